"""Operator tests on small rows built here, including odd ones.

Every row below is invented for the tests; none comes from a real feed.
"""

import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from lakeshape.functions.numbers import exact_decimal, legacy_smallint
from lakeshape.operators import clean as C
from lakeshape.operators import columns as COL
from lakeshape.operators.reshape import reshape
from lakeshape.operators.rules import CHECKS, InvalidRulesError, check_rules, rule_problems
from lakeshape.plans.cleaning import clean_events
from lakeshape.schema import CLEAN_ATTRIBUTES, FIXED_COLUMNS, LEGACY_LAYOUT, SMALLINT_COLUMNS
from lakeshape.sources.delimited import malformed_records, parse_delimited, read_delimited_files
from lakeshape.sources.files import UnsupportedFormatError, detect_format

# Legacy cast: every input and the value a non-ANSI string-to-smallint cast gives.
LEGACY_CASES = [
    ("12", 12), (" 7 ", 7), ("007", 7), ("+5", 5), ("-32768", -32768), ("12.99", 12), ("-12.99", -12),
    ("32767.9", 32767), (".5", 0), ("-.5", 0), ("5.", 5), (".", 0), ("1e3", None), ("32768", None),
    ("-32769", None), ("40000", None), ("+", None), ("1,200", None), ("$5", None), ("1.2.3", None),
    ("abc", None), ("NaN", None), ("", None), (None, None), ("\t-3\n", -3), ("99999999999999999999", None),
]


def test_legacy_smallint_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in LEGACY_CASES], "v string")
    got = [r[0] for r in df.select(legacy_smallint("v")).collect()]
    assert got == [e for _, e in LEGACY_CASES]


def test_exact_decimal_rounds_half_away_from_zero(spark):
    cases = [("12.345", Decimal("12.35")), ("-0.005", Decimal("-0.01")), ("5.", Decimal("5.00")),
             (".5", Decimal("0.50")), (".", None), ("1e3", None), ("40000", Decimal("40000.00")),
             (" 12.5 ", Decimal("12.50")), ("$45.10", None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r[0] for r in df.select(exact_decimal("v")).collect()]
    assert got == [e for _, e in cases]


def test_fill_nulls_by_type(spark):
    filled = spark.createDataFrame([(None, None, None, None, None)],
                                   "i int, h smallint, d double, m decimal(9,2), s string")
    assert tuple(C.fill_nulls(filled).first()) == (0, 0, 0.0, Decimal("0.00"), "")
    skipped = spark.createDataFrame([(None, None, None, None, None)], "l bigint, y tinyint, f float, b boolean, t date")
    assert tuple(C.fill_nulls(skipped).first()) == (None, None, None, None, None)
    nan = spark.createDataFrame([(float("nan"),)], "d double")
    assert C.fill_nulls(nan).first()[0] == 0.0
    only_s = C.fill_nulls(filled, schema=T.StructType([T.StructField("s", T.StringType())]))
    assert tuple(only_s.first()) == (None, None, None, None, "")
    assert tuple(C.fill_nulls(C.fill_nulls(filled)).first()) == tuple(C.fill_nulls(filled).first())


def test_null_profile_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "", float("nan")), (None, None, "", float("nan"))],
                               "a int, b string, c string, d double")
    counts = {r["column_name"]: (r["rows"], r["nulls"]) for r in C.null_profile(df).collect()}
    assert counts == {"a": (2, 1), "b": (2, 2), "c": (2, 0), "d": (2, 0)}
    assert C.drop_empty_columns(df).columns == ["a", "c", "d"]
    empty = spark.createDataFrame([], "a int, b string, c string, d double")
    assert C.drop_empty_columns(empty).columns == []


def test_lookup_map_and_table(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,)], "k string")
    assert [r[1] for r in COL.lookup(df, {"a": "x"}, "k", "v").collect()] == ["x", None, None]
    table = spark.createDataFrame([("a", "x")], "key string, value string")
    got = sorted(COL.lookup(df, table, "k", "v").collect(), key=lambda r: (r[0] is None, r[0] or ""))
    assert [tuple(r) for r in got] == [("A", None), ("a", "x"), (None, None)]


def test_text_normalisation(spark):
    df = spark.createDataFrame([("Rx Cost",), (" A  b ",), (None,)], "s string")
    got = [r[0] for r in COL.underscore_string_spaces(COL.lower_strings(df)).collect()]
    assert got == ["rx_cost", "_a__b_", None]


def test_column_operators(spark):
    df = spark.createDataFrame([("x", "1"), ("y", "2"), (None, "3")], "k string, v string")
    assert COL.keep_values(df, "k", ["x"]).count() == 1
    renamed = COL.rename(df, {"v": "w", "missing": "z"})
    assert renamed.columns == ["k", "w"]
    assert COL.drop(df, ["v", "missing"]).columns == ["k"]
    padded = COL.pad(df, ["v", "extra"])
    assert padded.columns == ["k", "v", "extra"] and padded.schema["extra"].dataType == T.StringType()
    with pytest.raises(Exception):
        COL.project(df, ["k", "absent"])
    assert COL.union_all([df, df.select("k")]).count() == 6


def test_detect_format():
    for path in ["a.csv", "v1.2/a.csv", "A.CSV", "a.csv.gz", "x/b.tsv", "c.XLSX", "d.parquet.snappy"]:
        assert detect_format(path) in ("csv", "tsv", "xlsx", "parquet")
    for path in ["a", "a.foo", "folder/", "notes/README"]:
        with pytest.raises(UnsupportedFormatError):
            detect_format(path)


def test_csv_files_drop_malformed_under_any_projection(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a.csv")
    with open(path, "w") as f:
        f.write('a,b,c\n1,x,p\n2,y\n3,z,q,extra\n4,,""\n')
    df = read_delimited_files(spark, path, ["a", "b", "c"], file_col=None)
    assert sorted(tuple(r) for r in df.collect()) == [("1", "x", "p"), ("4", None, None)]
    assert df.select("a").count() == 2
    assert sorted(r[0] for r in df.select("a").collect()) == ["1", "4"]


def test_csv_text_parse_and_quarantine(spark):
    # Made-up landing file: BOM, CRLF, quoting, a blank line and two malformed records.
    content = ('﻿id,event_descr,note\r\n'
               'm1,"click, fast","say ""hi"""\r\n'
               '\r\n'
               'm2,view\r\n'
               'm3,view,"",extra\r\n'
               'm4,,plain \r\n')
    files = spark.createDataFrame([("f1.csv", content)], "source_file string, content string")
    good = parse_delimited(files, columns=["id", "event_descr", "note"])
    assert sorted(tuple(r) for r in good.collect()) == [
        ("m1", "click, fast", 'say "hi"', "f1.csv"), ("m4", None, "plain ", "f1.csv")]
    bad = malformed_records(files)
    assert sorted((r["line_no"], r["fields"], r["record"]) for r in bad.collect()) == [
        (4, 2, "m2,view"), (5, 4, 'm3,view,"",extra')]


def _workbook(rows_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" '
                                                 f'Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


RULES_HEADER = ["event_description", "event_category"] + [f"attribute{n}" for n in range(1, 11)]
# The rule table of the golden case: descriptions, categories and slot attributes are invented.
GOLDEN_RULES = [
    ["click", "Contact", "Call Category", "Inquiry Reason Description", "Disposition Description", "Origin",
     "Location", "", "", "", "", ""],
    ["view", "CONTACT", "call category", "Inquiry Reason Description", "Disposition Description", "ORIGIN",
     "Location", "", "", "", "", ""],
    ["purchase", "Rx Paid", "GPI Drug Class Description", "Drug Group ID", "Rx Cost", "Net Paid Amount",
     "Brand Name", "Drug Group Description", "Pay Day Supply Count", "Generic Name", "Member Responsible Amount",
     "GPI Drug Group8 ID"],
    ["signup", "Medical Claim", "Diagnosis", "Place of Treatment", "Charge Amount", "", "Net Paid Amount",
     "Status Code", "COB", "Claim Tier", "NDC ID", "GPI Drug Group6 ID"],
]
# Landing rows of the golden case (made up), as a CSV file: repeats, stray slot values,
# no rule, wrong case, null key and two records with a wrong field count.
GOLDEN_CSV = """id,event_descr,event_attr1,event_attr2,event_attr3,event_attr4,event_attr5,event_attr6,event_attr7,event_attr8,event_attr9,event_attr10,Days,PAY_DAY_SUPPLY_CNT,PAYABLE_QTY,MME,DRUG_TYPE,Specialty,Specialty2,Specialty3
m1,click,Billing,Balance,Resolved,Phone,Home,stray,,,,,-3,,,,,,,
m1,click,Billing,Balance,Resolved,Phone,Home,stray,,,,,-3,,,,,,,
m2,view,Benefits,,,,,,,,,,0,,,,,,,
m3,purchase,Analgesic,065,12.99,40000,BrandA,Pain,30,generic-a,-2.50,00650010,10,30,60.5,22.5,TABLET,Family,,
m4,signup,Sprain,Clinic,32767.9,ignored,88.10,OK,N,T1,00012,006500,abc,,,,,,,
m5,error,x,,,,,,,,,,1,,,,,,,
m6,Click,x,,,,,,,,,,1,,,,,,,
m7,,x,,,,,,,,,,1,,,,,,,
m8,purchase,too,short
m9,purchase,x,,,,,,,,,,1,,,,,,,,extra
"""


def _rules(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RULES_HEADER))


def test_golden_case_end_to_end(spark):
    files = spark.createDataFrame([("golden.csv", GOLDEN_CSV)], "source_file string, content string")
    events = parse_delimited(files)
    clean = clean_events(events, _rules(spark, GOLDEN_RULES), LEGACY_LAYOUT)
    assert clean.columns == LEGACY_LAYOUT.columns
    rows = [r.asDict() for r in clean.collect()]
    assert sorted(r["id"] for r in rows) == ["m1", "m1", "m2", "m3", "m4"]
    defaults = {c: (0 if c in SMALLINT_COLUMNS else "") for c in [*CLEAN_ATTRIBUTES, *FIXED_COLUMNS]}
    expected = {
        "m1": dict(event_category="contact", call_category="Billing", inquiry_reason_description="Balance",
                   disposition_description="Resolved", origin="Phone", location="Home", Days=-3),
        "m2": dict(event_category="contact", call_category="Benefits"),
        "m3": dict(event_category="rx_paid", drug_group_id="065", gpi_drug_class_description="Analgesic",
                   generic_name="generic-a", rx_cost=12, brand_name="BrandA", gpi_drug_group8_id="00650010",
                   pay_day_supply_count=30, member_responsible_amount=-2, drug_group_description="Pain",
                   Days=10, PAY_DAY_SUPPLY_CNT=30, PAYABLE_QTY=60, MME="22.5", DRUG_TYPE="TABLET", Specialty="Family"),
        "m4": dict(event_category="medical_claim", place_of_treatment="Clinic", net_paid_amount=88, cob="N",
                   ndc_id="00012", status_code="OK", diagnosis="Sprain", gpi_drug_group6_id="006500",
                   charge_amount=32767, claim_tier="T1"),
    }
    for r in rows:
        want = {**defaults, **expected[r["id"]]}
        for c, v in want.items():
            assert r[c] == v, (r["id"], c, r[c], v)


def test_keep_unmatched_keeps_every_row(spark):
    files = spark.createDataFrame([("golden.csv", GOLDEN_CSV)], "source_file string, content string")
    events = parse_delimited(files)
    kept = reshape(events, _rules(spark, GOLDEN_RULES), unmatched="keep")
    assert kept.count() == events.count() == 8
    assert kept.where("event_category IS NULL").count() == 3


@pytest.mark.parametrize("change,check", [
    (lambda rows: rows + [rows[0]], 1),
    (lambda rows: [[*rows[0][:1], "  ", *rows[0][2:]]] + rows[1:], 2),
    (lambda rows: [[None, *rows[0][1:]]] + rows[1:], 2),
    (lambda rows: [rows[0][:6] + ["Status Code"] + rows[0][7:]] + rows[1:], 3),
    (lambda rows: [rows[0][:7] + ["Origin"] + rows[0][8:]] + rows[1:], 4),
    (lambda rows: [rows[0][:7] + ["Days"] + rows[0][8:]] + rows[1:], 5),
])
def test_invalid_rule_tables_are_rejected(spark, change, check):
    rules = _rules(spark, change([list(r) for r in GOLDEN_RULES]))
    report = rule_problems(rules).first()
    assert check in report["problems"], (report["problems"], CHECKS[check])
    with pytest.raises(InvalidRulesError):
        check_rules(rules)


def test_empty_rule_table_is_rejected(spark):
    with pytest.raises(InvalidRulesError):
        check_rules(_rules(spark, []))


def test_missing_tokens_mark_unused_slots(spark):
    rows = [list(r) for r in GOLDEN_RULES]
    rows[0][7] = "NA"
    rows[1][7] = "None"
    check_rules(_rules(spark, rows))


def test_landing_without_empty_columns(spark, sf001):
    from lakeshape.plans import profiling
    df = profiling.landing_without_empty_columns(spark, sf001)
    empty = [r[0] for r in profiling.empty_columns(spark, sf001).collect()]
    assert set(df.columns) == set(landing_columns(spark, sf001)) - set(empty)
    assert df.count() == spark.read.parquet(os.path.join(sf001, "composite_events.parquet")).count()


def landing_columns(spark, folder):
    return spark.read.parquet(os.path.join(folder, "composite_events.parquet")).columns


def test_xml_round_trip_keeps_text(spark, scratch_dir):
    from lakeshape.sources.files import read_table
    # Made-up rows: leading zeros, surrounding spaces, case, a missing value and markup characters.
    rows = [("007", " Spaced ", None), ("M1", "a<b & c", "x"), ("m1", "", "1e3")]
    df = spark.createDataFrame(rows, "id string, note string, Days string")
    path = os.path.join(scratch_dir, "events.xml")
    df.write.option("rowTag", "event").xml(path)
    back = read_table(spark, path, "xml", columns=["id", "note", "Days"], rowTag="event")
    got = sorted(tuple(r) for r in back.collect())
    assert ("007", " Spaced ", None) in got and ("M1", "a<b & c", "x") in got
    assert len(got) == 3


def test_tsv_files_read_like_csv(spark, scratch_dir):
    from lakeshape.sources.files import read_table
    path = os.path.join(scratch_dir, "feed.tsv")
    # Made-up TSV: a quoted field holding a tab and a doubled quote, an empty field, a short record.
    with open(path, "w") as f:
        f.write('id\tevent_descr\tnote\nm1\t"a\tb ""q"""\t\nm2\tview\nm3\tclick\t z \n')
    df = read_table(spark, path, columns=["id", "event_descr", "note"])
    assert sorted(tuple(r) for r in df.collect()) == [("m1", 'a\tb "q"', None), ("m3", "click", " z ")]


def test_delimited_files_by_header_name_and_type(spark, scratch_dir):
    from lakeshape.sources.files import read_table
    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w") as f:
        f.write("note,own,n\nx,y,1\n,z,2\nw,v,many\n")
    assert read_table(spark, path).columns == ["note", "own", "n"]
    by_name = read_table(spark, path, columns=["n", "note", "absent"])
    assert sorted(map(tuple, by_name.collect()), key=str) == [("1", "x", None), ("2", None, None), ("many", "w", None)]
    typed = read_table(spark, path, schema=T.StructType([T.StructField("n", T.IntegerType()), T.StructField("note", T.StringType())]))
    assert dict(typed.dtypes) == {"n": "int", "note": "string"}
    assert sorted(map(tuple, typed.collect())) == [(1, "x"), (2, None)]


def test_one_large_delimited_file_is_read_by_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w") as f:
        f.write("a,b\n" + "".join(f"{i},text\n" for i in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = read_delimited_files(spark, path, file_col=None)
        assert df.rdd.getNumPartitions() > 4 and df.distinct().count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_with_equal_headers_are_listed_once(spark, tmp_path, monkeypatch):
    """One file tells the columns, also those in folder names; only the read itself lists all."""
    from pyspark.sql import DataFrameReader
    from lakeshape.sources.delimited import read_mixed_files

    for day in range(5):
        (tmp_path / f"day=00{day}").mkdir()
        (tmp_path / f"day=00{day}" / "part.csv").write_text(f"a,b\n{day},x\n")
    listed, read = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, *args, **options: listed.append(len(path)) or read(self, path, *args, **options))
    rows = read_mixed_files(spark, str(tmp_path), file_col=None).select("a", "b", "day").collect()
    assert sorted(map(tuple, rows)) == [(str(day), "x", f"00{day}") for day in range(5)]
    assert listed.count(5) == 1
