"""Synthetic data for three shops with ten valid sale lines, small enough to verify by hand."""

from datetime import datetime

ANA = 100000001
RUI = 100000002
COSTA = 100000003
LIMA = 100000004

_CITY_AND_POSTAL_CODE = ("Viseu", "3500-000")
_BREAD = ("AAA111", "Pão", 2.5, "Trigo")
_TART = ("CCC333", "Tarte", 4.0, "Amêndoa")
_ANA = (ANA, "Ana S.", "other@x.example", "Rua A 1", *_CITY_AND_POSTAL_CODE)
_COSTA = (COSTA, "Ana Costa", "ana@x.example", "Rua C 3", *_CITY_AND_POSTAL_CODE)


def make_till_row(
    line_no, nif, sku, quantity="1", price="1.00", day="2024-04-02", **overrides
):
    fields = {"product": "Pão", "name": "Zé Lima", "email": "ze@y.example", **overrides}
    sale = (str(line_no), fields["product"], quantity, price, day)
    return (line_no, *sale, fields["name"], fields["email"], sku, str(nif))


CLEAN_TABLES = {
    "shop_customers": [
        (ANA, "Ana", "Silva", "ana@x.example", "000 000 001", datetime(2023, 1, 1)),
        (RUI, "Rui", "D'Eça", "rui.eca@x.example", "000 000 002", datetime(2023, 6, 1)),
    ],
    "shop_addresses": [
        (1, "Rua A 1", *_CITY_AND_POSTAL_CODE, datetime(2023, 1, 1), ANA),
        (2, "Rua B 2", *_CITY_AND_POSTAL_CODE, datetime(2023, 6, 1), RUI),
    ],
    "shop_products": [
        (1, "AAA111", "Pão", "Fresco", 2.0, datetime(2023, 1, 1)),
        (2, "BBB222", "Bolo", "Doce", 5.5, datetime(2023, 1, 1)),
    ],
    "shop_orders": [
        (1, datetime(2023, 12, 31, 23, 30), ANA, 1),
        (2, datetime(2024, 1, 10, 9, 0), RUI, 2),
        (3, datetime(2024, 1, 15, 10, 0), RUI, 3),
    ],
    "shop_order_items": [(1, 3, 1, 1), (2, 1, 2, 1), (3, 2, 2, 3)],
    "order_documents": [
        (1, _ANA, [(_BREAD, 2)], 5.0, "2024-01-15", "fatura"),
        (
            2,
            _COSTA,
            [(_TART, 1), (_TART, 2)],
            12.0,
            "2024-04-02",
            "fatura_simplificada",
        ),
        (3, _COSTA, [(_TART, 1)], 4.0, "2024-02-29", "recibo"),
    ],
    "till_rows": [
        make_till_row(1, LIMA, "DDD444", "4", "1.25"),
        make_till_row(
            2, ANA, "AAA111", "1", "3.00", name="A. Silva", email="a@y.example"
        ),
        make_till_row(
            3, LIMA, "BBB222", "1", "6.00", name="José Lima", email="jose@y.example"
        ),
    ],
}
