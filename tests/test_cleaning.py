"""Cleaning semantics on small hand-built records, including odd ones."""

from datetime import datetime

import pytest

from tillroll.operators import cleaning
from tillroll.operators.schemas import ColumnContractError, RAW_COLUMNS
from tillroll.plans.trusted import run_trusted_build

RAW_SCHEMA = "src_pos bigint, source_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)

# Twelve invented invoice lines: each one pins a cleaning rule.
GOLDEN = [
    ("1001", " ab1 ", 'MUG, "BLUE"', "6", "1/2/2011 8:26", "2.55", "17850", "United Kingdom"),
    ("1001", "AB1", "MUG OLD", "4", "1/2/2011 8:26", "2.55", "17850.0", "United Kingdom"),
    ("c1002", "AB1", "MUG NEW", "-2", "13/2/2011 9:00", "2.55", "17850", "United Kingdom"),
    ("1003", "AB1", "MUG TIE", "1", "2/13/2011 9:00", "2.55", "", "France"),
    ("1004", "B2", "LAMP £", "1", "3/3/2011 10:00", "0.125", "guest", "France"),
    ("1005", "B2", "", "-5", "4/3/2011 10:00", "0", "", "France"),
    ("C1006", "RET3", "RETURN ONLY", "-1", "5/3/2011 11:00", "9.99", "12000", "Spain"),
    ("A1007", "ADJ", "BAD DEBT", "1", "6/3/2004 12:00", "-100.00", "", "Spain"),
    ("1008", "PAD4", "PADS", "1000", "7/3/2011 13:00", "0.001", "13000", "Spain"),
    ("1008", "PAD4", "PADS", "1000", "7/3/2011 13:00", "0.001", "13000", "Spain"),
    (" ", "X9", "NO INVOICE", "1", "8/3/2011 9:00", "1.00", "14000", "Spain"),
    ("1009", "", "MANY FAULTS", "abc", "31/2/2011 9:00", "free", "14000", "NA"),
]


def raw_frame(spark, records):
    rows = [(i, "golden.csv", *r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def cleaned(spark, records):
    return {r["src_pos"]: r for r in cleaning.clean_invoice_lines(raw_frame(spark, records)).collect()}


def test_golden_rows(spark):
    out = cleaned(spark, GOLDEN)
    assert out[0]["stock_code"] == "AB1" and out[0]["description"] == 'MUG, "BLUE"'
    assert out[0]["invoice_date"] == datetime(2011, 2, 1, 8, 26)
    assert out[1]["customer_id"] == 17850
    assert out[2]["invoice_no"] == "C1002" and out[2]["is_cancellation"] is True
    assert out[3]["invoice_date"] == datetime(2011, 2, 13, 9, 0)
    assert out[4]["customer_id"] is None and out[4]["description"] == "LAMP £"
    assert out[4]["line_total"] == 0.12
    assert out[5]["description"] is None and out[5]["line_total"] == 0.0
    assert out[7]["unit_price"] == -100.0 and out[7]["invoice_date"] == datetime(2004, 3, 6, 12, 0)
    assert out[8]["line_total"] == 1.0
    valid = [k for k, r in out.items() if r["invalid_reasons"] == ""]
    assert sorted(valid) == list(range(10))
    assert out[10]["invalid_reasons"] == "missing_or_invalid_invoice_no"
    assert out[11]["invalid_reasons"] == ";".join(
        f"missing_or_invalid_{c}" for c in ("stock_code", "quantity", "unit_price", "invoice_date", "country"))


@pytest.mark.parametrize("text, expected", [
    ("6.0", 6), ("1e3", 1000), ("+7", 7), ("1.5", None), ("abc", None), ("1,000", None), ("", None),
    ("1.0000000000000000000001", None), ("1e-30", None), ("5.0000000000000000000000", 5), ("1.50e1", 15), ("1.55e1", None),
    ("700e-2", 7), ("705e-2", None), ("0e-9", 0), (".0", 0), ("12.e0", 12), ("1e999999999999", None), ("1e-99999999999", None),
    ("99999999999999999999", None), ("　 12 \t", 12), ("NaN", None), (" NA", None), ("-0", 0),
])
def test_quantity_parsing(spark, text, expected):
    rec = ("1", "A", "d", text, "1/2/2011 8:26", "1", "1", "X")
    assert cleaned(spark, [rec])[0]["quantity"] == expected


@pytest.mark.parametrize("text, expected", [
    ("0.125", 0.125), ("inf", None), ("NaN", None), ("0x1p3", None), ("1,25", None), ("1d", None),
    ("1e400", None), ("-11.06", -11.06), (".5", 0.5),
])
def test_price_parsing(spark, text, expected):
    rec = ("1", "A", "d", "1", "1/2/2011 8:26", text, "1", "X")
    assert cleaned(spark, [rec])[0]["unit_price"] == expected


@pytest.mark.parametrize("text, expected", [
    ("9/3/2011 8:26", datetime(2011, 3, 9, 8, 26)),
    ("12/13/2010 10:00", datetime(2010, 12, 13, 10, 0)),
    ("03/04/2010 08:27:00", datetime(2010, 4, 3, 8, 27)),
    ("2010-06-08 16:57:00", datetime(2010, 6, 8, 16, 57)),
    ("2010-06-08 16:57", datetime(2010, 6, 8, 16, 57)),
    ("31/2/2011 9:00", None), ("1/2/11 9:00", None), ("1/2/2011 24:00", None), ("1/2/2011 9:5", None),
    ("1/2/2011 9:05:60", None), ("2010-06-08T16:57:00", None), ("not a date", None),
    ("29/2/2012 9:00", datetime(2012, 2, 29, 9, 0)),
])
def test_date_parsing(spark, text, expected):
    rec = ("1", "A", "d", "1", text, "1", "1", "X")
    assert cleaned(spark, [rec])[0]["invoice_date"] == expected


def test_month_first_option(spark):
    raw = raw_frame(spark, [("1", "A", "d", "1", "1/2/2011 8:26", "1", "1", "X")])
    row = cleaning.clean_invoice_lines(raw, day_first=False).first()
    assert row["invoice_date"] == datetime(2011, 1, 2, 8, 26)


def test_line_total_rounds_half_to_even(spark):
    out = cleaned(spark, [("1", "A", "d", "1", "1/2/2011 8:26", "1.015", "1", "X"),
                          ("2", "A", "d", "1", "1/2/2011 8:26", "0.125", "1", "X")])
    assert out[0]["line_total"] == 1.01 and out[1]["line_total"] == 0.12


def test_missing_raw_column_is_named(spark):
    raw = raw_frame(spark, GOLDEN).drop("Country")
    with pytest.raises(ColumnContractError, match="Country"):
        cleaning.clean_invoice_lines(raw)


def test_every_record_lands_once(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/invoice_lines_raw.parquet")
    valid, rejected = cleaning.split_valid_rejected(cleaning.clean_invoice_lines(raw))
    assert valid.count() + rejected.count() == raw.count()
    assert valid.join(rejected, "src_pos").count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/invoice_lines_raw.parquet")
    a = cleaning.clean_invoice_lines(raw.repartition(1))
    b = cleaning.clean_invoice_lines(raw.repartition(13, "Country"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_n_rows(spark):
    valid, _ = cleaning.split_valid_rejected(cleaning.clean_invoice_lines(raw_frame(spark, GOLDEN)))
    assert [r["src_pos"] for r in cleaning.first_n_rows(valid, 3).collect()] == [0, 1, 2]
    assert cleaning.first_n_rows(valid, 0).count() == 0
    with pytest.raises(ValueError):
        cleaning.first_n_rows(valid, -1)


def test_reason_counts_and_manifest(spark):
    tagged = cleaning.clean_invoice_lines(raw_frame(spark, GOLDEN))
    counts = {r["reason"]: r["n_rows"] for r in cleaning.reject_reason_counts(tagged).collect()}
    assert counts == {"missing_or_invalid_invoice_no": 1, "missing_or_invalid_stock_code": 1,
                      "missing_or_invalid_quantity": 1, "missing_or_invalid_unit_price": 1,
                      "missing_or_invalid_invoice_date": 1, "missing_or_invalid_country": 1}
    m = cleaning.trusted_manifest(tagged, datetime(2024, 1, 2, 3, 4, 5)).first()
    assert (m["row_count_read"], m["row_count_valid"], m["row_count_rejected"]) == (12, 10, 2)
    assert m["generated_at_utc"] == "2024-01-02T03:04:05+00:00"
    assert m["valid_columns"][0] == "invoice_no" and len(m["valid_columns"]) == 10


def test_trusted_build_names_all_missing_columns(spark, tmp_path):
    raw = raw_frame(spark, GOLDEN).drop("Country", "Quantity")
    with pytest.raises(ColumnContractError, match=r"\['Country', 'Quantity'\]"):
        run_trusted_build(spark, raw, str(tmp_path / "out"))
