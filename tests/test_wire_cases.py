"""Decoding of order messages. Every message here is made up for the test."""

import pytest

from orderlens.functions.json_codec import decode_events, decode_typed_records, encode_events
from orderlens.schemas import EVENT_COLUMNS

BASE = '"order_item_id": "OI-1", "order_id": "ORD-1", "order_date": "2024-01-05"'


def decode_one(spark, text):
    df = spark.createDataFrame([(None if text is None else bytearray(text.encode("utf-8")),)], "value binary")
    return decode_events(df).first().asDict()


def test_unknown_field_is_ignored_and_missing_is_null(spark):
    row = decode_one(spark, "{" + BASE + ', "extra": 1}')
    assert row["order_item_id"] == "OI-1" and row["category"] is None


def test_names_are_case_sensitive(spark):
    row = decode_one(spark, '{"Order_Date": "2024-01-05", "order_id": "ORD-1"}')
    assert row["order_date"] is None and row["order_id"] == "ORD-1"


@pytest.mark.parametrize("token", ["2.0", '"2"', "NaN", "3000000000"])
def test_quantity_takes_only_int_range_integers(spark, token):
    row = decode_one(spark, "{" + BASE + f', "quantity": {token}, "unit_price": 4.5' + "}")
    assert row["quantity"] is None and row["unit_price"] == 4.5 and row["order_id"] == "ORD-1"


def test_doubles_take_numbers_but_not_strings(spark):
    row = decode_one(spark, '{"unit_price": 3, "total_amount": "3.5", "product_price": "NaN"}')
    assert row["unit_price"] == 3.0 and row["total_amount"] is None and row["product_price"] is None


def test_bare_nan_is_null_everywhere(spark):
    row = decode_one(spark, '{"category": NaN, "unit_price": NaN, "quantity": NaN, "brand": "ok"}')
    assert row["category"] is None and row["unit_price"] is None and row["quantity"] is None and row["brand"] == "ok"


def test_nan_inside_text_is_kept(spark):
    text = 'ratio: NaN, \\"NaN\\" NaN'
    row = decode_one(spark, '{"product_name": "' + text + '", "brand": NaN}')
    assert row["product_name"] == 'ratio: NaN, "NaN" NaN' and row["brand"] is None


def test_number_in_string_field_is_text(spark):
    assert decode_one(spark, '{"customer_id": 12}')["customer_id"] == "12"


@pytest.mark.parametrize("number", ["12.50", "-0.10", "1e5", "1.0E+2", "12345678901234567890123", "0"])
def test_a_number_in_a_text_field_keeps_its_digits(spark, number):
    row = decode_one(spark, '{"brand": "\\"category\\": 1.50, x", "category" : ' + number + ', "unit_price": 2.50}')
    assert row["category"] == number and row["brand"] == '"category": 1.50, x' and row["unit_price"] == 2.5


@pytest.mark.parametrize("token", ["007", "1.", "1.2.3", "12abc", "+1"])
def test_a_malformed_number_in_a_text_field_spoils_the_message(spark, token):
    assert set(decode_one(spark, '{"order_id": "x", "category": ' + token + "}").values()) == {None}


@pytest.mark.parametrize("text", ['{"order_id": "ORD-1"', "[1, 2]", "", None, "not json"])
def test_undecodable_gives_all_nulls(spark, text):
    row = decode_one(spark, text)
    assert all(row[c] is None for c in EVENT_COLUMNS)


def test_strings_are_unchanged(spark):
    row = decode_one(spark, '{"customer_name": "  咲桜 \\u00e9 ", "category": "home "}')
    assert row["customer_name"] == "  咲桜 é " and row["category"] == "home "


def test_encode_then_decode_round_trips(spark):
    rows = [
        ("OI-000000000042", "o1", "p1", 2, 10.1, "c1", "2024-01-05", 0.30000000000000004, "card", "MX",
         "Lámp, \"big\"", None, 11.0, "Acme", " Ana ", None),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in [
        ("order_item_id", "string"), ("order_id", "string"), ("product_id", "string"), ("quantity", "int"),
        ("unit_price", "double"), ("customer_id", "string"), ("order_date", "string"), ("total_amount", "double"),
        ("payment_method", "string"), ("shipping_country", "string"), ("product_name", "string"),
        ("category", "string"), ("product_price", "double"), ("brand", "string"), ("customer_name", "string"),
        ("country", "string")]))
    messages = encode_events(events)
    assert "NaN" not in "".join(bytes(r.value).decode() for r in messages.collect())
    assert sorted(map(tuple, decode_events(messages).collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)


def test_decode_typed_records_covers_twelve_types(spark):
    fields = [("s", "string"), ("i", "int"), ("l", "long"), ("sh", "short"), ("d", "double"), ("f", "float"),
              ("b", "boolean"), ("dt", "date"), ("ts", "timestamp"), ("bin", "binary"), ("ai", "array_int"),
              ("as", "array_string")]
    text = ('{"s": "x", "i": 1, "l": 5000000000, "sh": 7, "d": 1.5, "f": 2.5, "b": true, "dt": "2024-01-05",'
            ' "ts": "2024-01-05T10:00:00Z", "bin": "AQI=", "ai": [1, 2], "as": ["a", "b"]}')
    df = spark.createDataFrame([(text,)], "j string")
    row = decode_typed_records(df, "j", fields).first()
    assert (row.s, row.i, row.l, row.sh, row.d, row.f, row.b) == ("x", 1, 5000000000, 7, 1.5, 2.5, True)
    assert str(row.dt) == "2024-01-05" and row.ts.hour == 10 and row.ai == [1, 2] and row["as"] == ["a", "b"]
    assert row.bin is not None


def test_unknown_type_name_fails(spark):
    df = spark.createDataFrame([("{}",)], "j string")
    with pytest.raises(KeyError):
        decode_typed_records(df, "j", [("x", "decimal")])
