"""Data quality gate that blocks publishing the mart if any check fails."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fornada import model
from fornada.mart.build import MartBuild
from fornada.operators.frames import constant_table
from fornada.quality.constraints import (
    MART_DOMAINS,
    find_domain_violations,
    find_duplicate_values,
)
from fornada.storage.warehouse import Warehouse

FINDINGS_FOLDER = "gate_findings"


def validate_and_publish(build: MartBuild) -> DataFrame:
    """Publish the build only if all checks pass, and always return one report row per check.

    All checks run on the full input, so a single run reports every violation. Failing rows are
    published alongside the mart in `FINDINGS_FOLDER`, one table per check. The fact table is only
    built if validation passes. A failed build is abandoned rather than resumed, because its
    sources are expected to be corrected first.
    """
    spark = build.sources.spark
    draft = build.write(model.REJECTED_LINES, model.ORPHAN_ADDRESSES, *MART_DOMAINS)
    checks = {
        "lines": draft.read(model.REJECTED_LINES),
        "address_owners": draft.read(model.ORPHAN_ADDRESSES),
        "domains": find_domain_violations(draft.read, MART_DOMAINS),
        "emails": find_duplicate_values(draft.read(model.CUSTOMERS), ["email"]),
    }
    findings_warehouse = Warehouse(spark, f"{build.warehouse.root}/{FINDINGS_FOLDER}")
    violation_counts = (
        findings_warehouse.replace_all(checks).row_counts(checks).collect()
    )

    all_passed = not any(violations for _, violations in violation_counts)
    if all_passed:
        build.publish()
    else:
        build.draft.abandon("refused by the gate")
    report = constant_table(
        spark, "check_name string, violations bigint", violation_counts
    )
    return report.withColumn("published", lit(all_passed))
