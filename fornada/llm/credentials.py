"""Finding secrets in texts, and linking the parts of a credential. Built-in functions only.

A credential has up to three roles: an identifier, a secret and an endpoint. Strong kinds of match
are always reported. Weak kinds, such as a user name, a URL or a random-looking token, are harmless
alone and are reported only where a part in a complementary role lies nearby in the same scope.

The texts are read once and never shuffled: only the lengths of matches and gaps leave the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from fornada.operators.frames import all_of, any_of, let
from fornada.storage.scratch import stage


@dataclass(frozen=True)
class CredentialRule:
    """Matches are leftmost and do not overlap. Those that fail `accept` are dropped afterwards.

    Every match holds one of the strings in `needs`, so texts without any are not searched.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    needs: tuple[str, ...] = ("",)
    accept: Callable[[Column], Column] = lambda match: lit(True)


def _has_mixed_case_and_digits(match: Column) -> Column:
    return all_of(match.rlike(characters) for characters in ("[a-z]", "[A-Z]", "[0-9]"))


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_KEY_PATTERN = "user(?:name)?|login|uid|(?:client|app|account|key)[_-]?s?id"
_HOST_KEY_PATTERN = "host(?:name)?|server|endpoint"
_VALUE_PATTERN = r"""[^\s"',;<>]+"""

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        _SECRET_ASSIGNMENT_PATTERN,
        strong=True,
        needs=_ASSIGNMENT_OPERATORS,
        accept=lambda match: length(
            regexp_extract(match, _SECRET_ASSIGNMENT_PATTERN, 2)
        )
        >= 8,
    ),
    CredentialRule(
        "access", "identifier", "AKIA[A-Z0-9]{12,}", strong=True, needs=("AKIA",)
    ),
    CredentialRule("hex", "secret", "[0-9a-f]{32,}", strong=True),
    CredentialRule(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_KEY_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "password",
        "secret",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN}"
        r"|(?<=\w:)[^\s:/@]++(?=@[\w.-]++[:/])",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "opaque",
        "secret",
        r"""(?<![^\s"'=:(,])[A-Za-z0-9][A-Za-z0-9+/_-]{19,}+=*""",
        accept=_has_mixed_case_and_digits,
    ),
    CredentialRule(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])(?:(?:{_HOST_KEY_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}[\w.-]++(?!://)|[a-z]++://[\w.-]++(?!:[^\s:/@]*+@))"
        r"(?::\d+)?|(?<=@)[\w.-]++(?::\d+|(?=/))",
        needs=_ASSIGNMENT_OPERATORS,
    ),
)
STRONG_KINDS = [kind.name for kind in CREDENTIAL_RULES if kind.strong]

# A scope ends at a blank line, a line of dashes or the [heading] of a settings file.
_SECTION_BREAK_RULE = CredentialRule(
    "break", "break", r"\n[\t\r\x20]*+(?:-{3,}+|\[[^\[\]\n]*+\])?[\t\r\x20]*+(?=\n)"
)


def find_secrets(docs: DataFrame, *, reach: int = 256) -> DataFrame:
    """One row per input row: `doc_id` and its `spans`, by start and then in the order of KINDS.

    A span has a `kind`, a `role`, a `start` and an exclusive `end` in code points, and in `linked`
    the roles of its partners. Partners lie in one scope, at most `reach` code points apart and
    without overlap, and exactly one of the two is a secret. A weak match inside a strong one is
    not a span of its own. The secrets themselves are not copied into the result.

    Null and empty texts have no spans. Rows are scanned separately, also where ids are null or
    repeated. Other input columns are ignored.
    """
    text = coalesce(col("text"), lit(""))
    parts = concat(
        *(
            _find_matches(text, kind, order)
            for order, kind in enumerate(CREDENTIAL_RULES)
        )
    )
    breaks = _find_matches(text, _SECTION_BREAK_RULE, len(CREDENTIAL_RULES))
    matches = let(parts, lambda p: when(size(p) > 1, concat(p, breaks)).otherwise(p))
    row_no = monotonically_increasing_id().alias("row_no")
    scanned = stage(docs.select(row_no, "doc_id", matches.alias("matches")), "matches")

    linked = _join_nearby_matches(_placed(scanned), reach)
    reported = linked.filter(col("kind").isin(STRONG_KINDS) | (size("linked") > 0))
    span = struct("kind", "role", "start", "end", "linked").alias("span")
    in_order = sort_array(collect_list(struct("start", "order", span)))
    spans = reported.groupBy("row_no").agg(in_order["span"].alias("spans"))
    rows = scanned.join(spans, "row_no", "left")
    return rows.select("doc_id", coalesce("spans", array()).alias("spans"))


def _find_matches(text: Column, kind: CredentialRule, order: int) -> Column:
    """The size of each match, and the step from the end of the previous match to its own."""

    def measure(match: Column, gap: Column) -> Column:
        return struct(
            lit(order).alias("order"),
            length(match).alias("size"),
            (length(gap) + length(match)).alias("step"),
            kind.accept(match).alias("accepted"),
        )

    def with_gaps(found: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(found))
        return when(size(found) > 0, zip_with(found, gaps, measure))

    possible = any_of(text.contains(needed) for needed in kind.needs)
    found = regexp_extract_all(text, lit(kind.pattern), 0)
    return coalesce(when(possible, let(found, with_gaps)), array())


def _placed(scanned: DataFrame) -> DataFrame:
    """One row per accepted match, with its position and scope. No window exceeds one text."""
    matches = scanned.select("row_no", posexplode("matches")).select(
        "row_no", "pos", "col.*"
    )
    end = F.sum("step").over(Window.partitionBy("row_no", "order").orderBy("pos"))
    kinds = (*CREDENTIAL_RULES, _SECTION_BREAK_RULE)
    parts = matches.repartition("row_no").withColumns(
        {
            "start": end - col("size"),
            "end": end,
            "kind": lit([kind.name for kind in kinds])[col("order")],
            "role": lit([kind.role for kind in kinds])[col("order")],
        }
    )
    so_far = Window.partitionBy("row_no").orderBy("start", "order")
    strong = col("kind").isin(STRONG_KINDS)
    is_break = col("kind") == _SECTION_BREAK_RULE.name
    inside_strong = F.max(when(strong, col("end")).otherwise(0)).over(so_far) >= col(
        "end"
    )
    parts = parts.filter("accepted").withColumns(
        {"scope": count_if(is_break).over(so_far), "own": strong | ~inside_strong}
    )
    wanted = parts.filter(col("own") & ~is_break)
    return wanted.select("row_no", "scope", "order", "kind", "role", "start", "end")


def _join_nearby_matches(parts: DataFrame, reach: int) -> DataFrame:
    """An interval join over bins of `reach` code points: a part meets only its neighbours."""
    start, end = col("start"), col("end")

    def in_bins(*positions: Column) -> DataFrame:
        bins = array(*(floor(position / max(reach, 1)) for position in positions))
        return parts.withColumn("bin", explode(array_distinct(bins)))

    place = ["row_no", "scope", "bin"]
    seeking = in_bins(start - reach, start, end, end + reach).alias("a")
    offered = in_bins(start, end).alias("b")
    gap = greatest(col("b.start") - col("a.end"), col("a.start") - col("b.end"))
    complementary = (col("a.role") == "secret") != (col("b.role") == "secret")
    same_place = all_of(col(f"a.{name}") == col(f"b.{name}") for name in place)
    pairs = seeking.join(
        offered, same_place & complementary & gap.between(0, reach), "left"
    )
    by_part = pairs.groupBy(*(f"a.{name}" for name in parts.columns))
    return by_part.agg(sort_array(collect_set("b.role")).alias("linked"))
