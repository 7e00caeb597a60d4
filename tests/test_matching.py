"""Tests for customer record linkage. All names, emails, phones and addresses are synthetic."""

import random
from shutil import copytree, ignore_patterns

import pytest

from fornada.matching import crowds, duplicates, jobs
from fornada.matching.duplicates import link_people
from fornada.matching.identities import cluster_by_email
from fornada.storage.scratch import stage
from tests.support import create_df, collect_sorted_rows, run_sql

RECORD_SCHEMA = "nif bigint, name string, email string, phone string, address string, postal_code string"


def test_shared_email_links_at_most_twenty_nifs(spark):
    rows = [(nif, " Family@x.example") for nif in range(20)] + [(0, "family@x.example")]
    rows += [(nif, "counter@x.example") for nif in range(100, 121)]
    rows += [
        (200, "no-at"),
        (201, "no-at"),
        (202, None),
        (19, "b@x.example"),
        (-1, "B@x.example"),
    ]
    clusters = collect_sorted_rows(
        cluster_by_email(create_df(spark, "nif bigint, email string", rows))
    )
    assert clusters[:21] == [(nif, -1, 21) for nif in range(-1, 20)]
    assert clusters[21:] == [(nif, nif, 1) for nif in [*range(100, 121), 200, 201, 202]]


def test_linkage_precision_and_recall_with_relatives_and_placeholders(spark):
    rng = random.Random(3)
    given_names = [
        a + b
        for a in ("Jo", "Má", "Te", "Ri", "Lu", "Sa")
        for b in "abcdefghijklmnopqrst"
    ]
    surnames = [
        a + b for a in "BCDFGLMNPRSTV" for b in ("arrelo", "ontim", "ússaro", "elmada")
    ]
    records, expected_links = [], {}
    for nif in range(3_000):
        given, surname = rng.choice(given_names), rng.choice(surnames)
        name = f"{given} {surname}"
        street = f"Rua Nova {nif}"
        phone = f"0{nif:08d}"
        email = "none@counter.example" if nif % 3 == 0 else f"p{nif}@x.example"
        records.append((nif, name, email, f"+351{phone}", street, "1000-001"))
        records.append((nif, name.upper(), None, "", None, None))
        if nif % 10 == 1:
            expected_links[nif + 10_000] = nif
            name_variant = f" {given.lower()}  Maria {surname.replace('rr', 'r').replace('ú', 'u')}"
            contact = rng.choice(
                [
                    (None, f"{phone[:3]} {phone[3:]} (ext. 4)", None, None),
                    (None, None, f"RUA NOVA, {nif}", "1000 001"),
                    *[(f"P{nif}+shop@x.example", None, None, None)] * (nif % 3 > 0),
                ]
            )
            records.append((nif + 10_000, name_variant, *contact))
        if nif % 10 == 2:
            relative_name = rng.choice(
                [f"{other} {surname}" for other in given_names if other != given]
            )
            records.append(
                (nif + 20_000, relative_name, email, phone, street, "1000-001")
            )
    records += [(-1, *[None] * 5), (-2, *[""] * 5), (-3, *[""] * 5)]

    people = collect_sorted_rows(
        link_people(create_df(spark, RECORD_SCHEMA, records)), "nif", "person_nif"
    )
    assert len(people) == len({record[0] for record in records})
    predicted_links = {
        (nif, person_nif) for nif, person_nif in people if nif != person_nif
    }
    true_positives = len(predicted_links & expected_links.items())
    assert true_positives >= 0.98 * len(
        predicted_links
    ) and true_positives >= 0.95 * len(expected_links)


def test_links_similar_names_but_not_relatives_or_placeholders(spark, as_if_large):
    rng = random.Random(4)

    def generate_names(count):
        return ["".join(rng.choices("abcdefghijlmnoprstuv", k=6)) for _ in range(count)]

    given_names = generate_names(200)
    surnames = generate_names(60)
    name_variants = [
        lambda given, middle, last: f"{given[1:]} {middle} {last}",
        lambda given, middle, last: f"{given[:3]}x{given[4:]} {last}",
        lambda given, middle, last: f"{given[0]}. {middle} {last}",
        lambda given, middle, last: f"{given} {last} {middle}",
        lambda given, middle, last: f"{last} {given}",
    ]
    records, expected_links = [], {}
    for nif in range(3_000):
        given, *family_names = rng.choice(given_names), *rng.sample(surnames, 2)
        email = "none@counter.example" if nif % 3 == 0 else f"p{nif}@x.example"
        contacts = (email, f"9{nif:08d}", f"Rua Nova {nif}", "1000-001")
        records.append((nif, " ".join([given, *family_names]), *contacts))
        if nif % 7 == 1:
            expected_links[nif + 10_000] = nif
            records.append(
                (nif + 10_000, name_variants[nif % 5](given, *family_names), *contacts)
            )
        if nif % 28 == 2:
            records.append(
                (nif + 20_000, " ".join([*generate_names(1), *family_names]), *contacts)
            )

    people = collect_sorted_rows(
        link_people(create_df(spark, RECORD_SCHEMA, records)), "nif", "person_nif"
    )
    assert {
        nif: person_nif for nif, person_nif in people if nif != person_nif
    } == expected_links


@pytest.mark.parametrize("copies", [41, 1_000])
def test_links_same_person_across_any_number_of_nifs(spark, copies):
    contacts = ("rita@x.example", "900000001", "Rua Nova 1", "1000-001")
    records = [(nif, "Rita Montim", *contacts) for nif in range(copies)]
    people = collect_sorted_rows(link_people(create_df(spark, RECORD_SCHEMA, records)))
    assert [row[:3] for row in people] == [(nif, 0, copies) for nif in range(copies)]
    assert all(row[3] >= 0.9 and row[4] == "address+email+phone" for row in people)


def test_oversized_blocks_match_all_pairs_comparison(spark, as_if_large):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abcdelmnoж", k=rng.randint(1, 6))) for _ in range(120)
    ]
    records = [
        (nif, "Rita Montim", "rita@x.example", None, None, None) for nif in range(45)
    ]
    name_variants = ["Rita Montin", "Montim Rita", "Rita", "R. Montim", "Rta Montim"]
    records += [
        (nif, name, *records[0][2:]) for nif, name in enumerate(name_variants, start=45)
    ]
    for nif in [*range(100, 400), *range(100, 200)]:
        name = " ".join(rng.sample(words, rng.randint(1, 3)))
        email, phone, house_number = (
            int(rng.expovariate(rate)) for rate in (1, 0.4, 0.1)
        )
        record = (
            name,
            f"p{email}@x.example",
            f"9{phone:08d}",
            f"Rua Nova {house_number}",
            "1000-001",
        )
        records += [
            (nif + 1_000 * copy, *record) for copy in range(rng.choice([1, 1, 1, 2, 3]))
        ]

    records = create_df(spark, RECORD_SCHEMA, records)
    people = collect_sorted_rows(link_people(records))
    assert [row[:3] for row in people[:50]] == [(nif, 0, 50) for nif in range(50)]
    assert people == collect_sorted_rows(link_people(records, block_size=10_000))


def test_multi_tile_block_compares_shared_names_without_materializing_pairs(
    spark, monkeypatch
):
    rng = random.Random(6)
    words = [
        "".join(rng.choices("abcdelmnoж", k=rng.randint(1, 6))) for _ in range(200)
    ]
    records = []
    for nif in range(600):
        given = rng.choice(["Ana", "Ana", "Anna", "A.", rng.choice(words)])
        name = " ".join([given, *rng.sample(words, rng.randint(0, 2))])
        records.append((nif, name, "none@counter.example", None, None, None))
        name = rng.choice([name, " ".join(rng.sample(words, 2))])
        records.append((nif, name, None, f"9{nif % 3 and nif // 2:08d}", None, None))
    for nif, word in enumerate(words[:90], start=1_000):
        records.append((nif, f"Rita {word} Montim", "rita@x.example", None, None, None))
    records = create_df(spark, RECORD_SCHEMA, records)
    expected = collect_sorted_rows(link_people(records, block_size=10_000))

    staged_dfs = []

    def spy(*args):
        staged_dfs.append(stage(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(duplicates, "stage", spy)
    monkeypatch.setattr(crowds, "stage", spy)
    monkeypatch.setattr(crowds, "BAND_SIZE", 60)
    assert collect_sorted_rows(link_people(records)) == expected
    assert expected[-1][1:3] == (1_000, 90)
    assert max(df.count() for df in staged_dfs) < 10_000


def test_every_known_nif_maps_to_one_person_without_loyalty_cards(
    spark, awkward_dir, tmp_path
):
    data_dir = copytree(
        awkward_dir, tmp_path / "data", ignore=ignore_patterns("loyal*")
    )
    people = collect_sorted_rows(jobs.link_duplicate_customers(spark, str(data_dir)))
    known_nifs_sql = "SELECT nif FROM shop_customers UNION SELECT nif FROM master_customers ORDER BY nif"
    assert [row[0] for row in people] == run_sql(awkward_dir, known_nifs_sql)[
        "nif"
    ].to_pylist()
    for _, person_nif, cluster_size, probability, _ in people:
        members = [row[0] for row in people if row[1] == person_nif]
        assert (min(members), len(members)) == (person_nif, cluster_size)
        assert cluster_size == 1 or probability >= 0.9
