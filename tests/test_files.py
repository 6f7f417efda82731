"""Landed-file readers and writers on small hand-built rows, including odd text."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tidyfeed import schemas
from tidyfeed.plans import refresh
from tidyfeed.session import work_dir
from tidyfeed.sources import files

T = dt.datetime


def local(uri: str) -> str:
    """A local filesystem path for a ``file:`` URI (the tests run in local mode)."""
    return uri[len("file:"):] if uri.startswith("file:") else uri


def odd_orders(spark):
    rows = [
        (1, 10, "MUG-1", 2, "$1,234.50", " Pending ", "05-Jan-2024", T(2024, 1, 5, 10, 0, 0, 123456)),
        (2, None, 'say "hi", ok', None, "  12.00 ", "On hold - call, then \"ship\"", None, None),
        (3, 11, " lmp-2 ", 0, None, "   ", "2024-1-5", T(2024, 1, 6)),
        (3, 11, " lmp-2 ", 0, None, "   ", "2024-1-5", T(2024, 1, 6)),
        (None, 12, "Zoë-Brønvik", -1, "-$50.00", "UPPER", "1/5/2024", T(2024, 1, 7, 23, 59, 59)),
        (4, 12, "A-1", 1, "1.00", "On hold,\ncall first\r\n\n", "\r", T(2024, 1, 8)),
        (5, 12, "\n", 1, "2.00", 'a "quoted"\n"line"', " \n ", T(2024, 1, 9)),
    ]
    return spark.createDataFrame(rows, schemas.ORDERS_FEED)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orders_csv_round_trip_keeps_padding_quotes_and_nulls(spark):
    uri = f"{work_dir(spark, 'csv-test')}/orders"
    source = odd_orders(spark)
    files.write_orders_csv(source, uri)
    text = "".join(open(os.path.join(local(uri), f)).read() for f in sorted(os.listdir(local(uri))) if f.endswith(".csv"))
    assert text.startswith("order_id,customer_id,sku,quantity,price,status,order_date,updated_at\n")
    assert '"say ""hi"", ok"' in text and "  12.00 " in text and "2024-01-05 10:00:00.123456" in text
    back = files.read_orders_csv(spark, uri)
    assert sorted_rows(back) == sorted_rows(source)


def test_orders_csv_files_have_a_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_PER_FILE", 2)
    uri, source = f"{work_dir(spark, 'csv-bounded')}/orders", odd_orders(spark).coalesce(1)
    files.write_orders_csv(source, uri)
    assert len([f for f in os.listdir(local(uri)) if f.endswith(".csv")]) == 4
    assert sorted_rows(files.read_orders_csv(spark, uri)) == sorted_rows(source)


def test_one_task_writes_orders_to_files_of_some_25_megabytes(spark, tmp_path):
    row = ["id", "1 AS customer_id", "'MUG-4821' AS sku", "2 AS quantity", "'$1,234.50' AS price", "'completed' AS status", "'05-Jan-2024' AS order_date"]
    time = "TIMESTAMP_NTZ '2024-01-05 10:00:00.123456' AS updated_at"
    files.write_orders_csv(spark.range(0, 600_000, 1, 1).selectExpr(*row, time), f"{tmp_path}/orders")
    sizes = [file.stat().st_size for file in (tmp_path / "orders").glob("part-*")]
    assert len(sizes) == 3 and max(sizes) < 32_000_000


def test_orders_csv_with_windows_line_ends(spark):
    folder = local(work_dir(spark, "csv-crlf"))
    with open(f"{folder}/part.csv", "w", newline="") as out:
        out.write(",".join(schemas.ORDERS_FEED.names) + '\r\n7,1,"a\nb",1,2.00,x,2024-01-01,2024-01-01 00:00:00\r\n')
    assert tuple(files.read_orders_csv(spark, folder).first()) == (7, 1, "a\nb", 1, "2.00", "x", "2024-01-01", T(2024, 1, 1))


def test_orders_csv_header_and_field_errors_fail(spark):
    folder = local(work_dir(spark, "csv-bad"))
    os.makedirs(f"{folder}/a")
    with open(f"{folder}/a/part.csv", "w") as out:
        out.write("order_id,customer,sku,quantity,price,status,order_date,updated_at\n1,2,a,1,1.00,x,2024-01-01,2024-01-01 00:00:00\n")
    with pytest.raises(Exception, match="(?i)header|CSV|schema"):
        files.read_orders_csv(spark, f"{folder}/a").collect()
    os.makedirs(f"{folder}/b")
    with open(f"{folder}/b/part.csv", "w") as out:
        out.write(",".join(schemas.ORDERS_FEED.fieldNames()) + "\n1,2,a,1,1.00,x,2024-01-01\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_orders_csv(spark, f"{folder}/b").collect()


def test_rejects_keep_good_lines_and_set_aside_bad_ones(spark):
    folder = local(work_dir(spark, "csv-rejects"))
    os.makedirs(f"{folder}/in")
    header = ",".join(schemas.ORDERS_FEED.fieldNames())
    # Made-up lines: two well formed, then too few fields, too many, text in a number, a bad time.
    lines = [
        '1,2,"a,b",1,$1.00,x,2024-01-01,2024-01-01 00:00:00',
        "2,,b,,,,,",
        "3,2,a,1,1.00,x,2024-01-01",
        "4,2,a,1,1.00,x,2024-01-01,2024-01-01 00:00:00,extra",
        "five,2,a,1,1.00,x,2024-01-01,2024-01-01 00:00:00",
        "6,2,a,1,1.00,x,2024-01-01,not-a-time",
    ]
    with open(f"{folder}/in/part.csv", "w") as out:
        out.write(header + "\n" + "\n".join(lines) + "\n")
    orders, rejects = refresh.ingest_orders_with_rejects(spark, f"{folder}/in", f"{folder}/out")
    assert sorted(r.order_id for r in orders.collect()) == [1, 2]
    assert sorted(r.raw_line for r in rejects.collect()) == sorted(lines[2:])
    assert all(r.source_file.endswith("part.csv") for r in rejects.collect())


def test_rejects_keep_texts_with_line_breaks(spark):
    folder = work_dir(spark, "csv-breaks")
    files.write_orders_csv(odd_orders(spark), f"{folder}/in")
    orders, rejects = refresh.ingest_orders_with_rejects(spark, f"{folder}/in", f"{folder}/out")
    assert sorted_rows(orders) == sorted_rows(odd_orders(spark)) and rejects.count() == 0


def odd_customers(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, "Zoë \"Z\" Brønvik", "Z@EXAMPLE.COM", d, 1, ("Kelvedon", None, "01234"), ["loyalty", "", None, "loyalty"]),
        (2, None, None, None, None, None, None),
        (2, None, None, None, None, None, None),
        (3, "  padded  ", "a@b.c", d, 2, (None, None, None), []),
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMERS_FEED)


def test_customers_json_lines_round_trip_with_explicit_nulls(spark):
    uri = f"{work_dir(spark, 'jsonl-test')}/customers"
    source = odd_customers(spark)
    files.write_customers_json_lines(source, uri)
    text = "".join(open(os.path.join(local(uri), f)).read() for f in os.listdir(local(uri)) if f.endswith(".json"))
    assert '"address":null' in text and '"tags":null' in text and '"state":null' in text
    assert sorted_rows(files.read_customers_json_lines(spark, uri)) == sorted_rows(source)


def test_customers_json_lines_malformed_line_fails(spark):
    folder = local(work_dir(spark, "jsonl-bad"))
    with open(f"{folder}/part.json", "w") as out:
        out.write('{"customer_id": 1}\n{"customer_id": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_customers_json_lines(spark, folder).collect()


def test_customers_json_array_reads_every_record_and_rejects_other_layouts(spark):
    folder = local(work_dir(spark, "jsonarr"))
    os.makedirs(f"{folder}/good")
    with open(f"{folder}/good/customers.json", "w") as out:
        out.write('[\n  {"tags": ["a", "a"], "customer_id": 1, "address": {"zip": null, "city": "X", "state": "S"}},\n'
                  '  {"customer_id": 2, "name": "", "extra": 5},\n  {"customer_id": 2, "name": ""}\n]\n')
    rows = files.read_customers_json_array(spark, f"{folder}/good").orderBy("customer_id").collect()
    assert [r.customer_id for r in rows] == [1, 2, 2]
    assert rows[0].tags == ["a", "a"] and rows[0].address.zip is None and rows[1].name == ""
    os.makedirs(f"{folder}/lines")
    with open(f"{folder}/lines/customers.json", "w") as out:
        out.write('{"customer_id": 1}\n{"customer_id": 2}\n')
    with pytest.raises(Exception, match="not one JSON array"):
        files.read_customers_json_array(spark, f"{folder}/lines").collect()
    os.makedirs(f"{folder}/broken")
    with open(f"{folder}/broken/customers.json", "w") as out:
        out.write('[{"customer_id": 1},\n{"customer_id": 2\n]\n')
    with pytest.raises(Exception):
        files.read_customers_json_array(spark, f"{folder}/broken").collect()


@pytest.mark.parametrize("between", ["},\n{", "}, {", "}\n, {", "},{\n"])
def test_json_array_is_read_a_few_records_at_a_time(spark, between):
    folder = local(work_dir(spark, "array-parts"))
    # Made-up names that hold what separates records, and an address over several lines.
    names = [f'{i} }}, {{ ], "quoted\\" [ é' for i in range(400)]
    records = [json.dumps({"customer_id": i, "name": name, "address": {"city": "X, ]", "zip": None}, "tags": ["a", "},"]}, indent=1)[1:-1] for i, name in enumerate(names)]
    with open(f"{folder}/customers.json", "w") as out:
        out.write("[ {" + between.join(records) + "} ]")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = files.read_customers_json_array(spark, folder).select("customer_id", "name", "address.city", "tags").collect()
        assert files._array_parts(spark, folder).count() == 400
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, rows)) == [(i, name, "X, ]", ["a", "},"]) for i, name in enumerate(names)]


# The texts below are made up to be deliberately malformed.
@pytest.mark.parametrize("text", ['[{"customer_id": 1},', '[{"customer_id": 1},\n]', '[{"customer_id": 1},\n,\n{"customer_id": 2}]', '[,\n{"customer_id": 1}]',
                                  '{"customer_id": 1},\n{"customer_id": 2}]', '[{"customer_id": 1},\n{"customer_id": 2}] [{"customer_id": 3},\n{"customer_id": 4}]'])
def test_json_array_with_a_break_between_records_is_refused(spark, text):
    folder = local(work_dir(spark, "array-broken"))
    with open(f"{folder}/part.json", "w") as out:
        out.write(text)
    with pytest.raises(Exception, match="not one JSON array"):
        files.read_customers_json_array(spark, folder).collect()


def test_infer_schema_of_landed_files(spark):
    uri = f"{work_dir(spark, 'infer')}/orders"
    files.write_orders_csv(odd_orders(spark), uri)
    inferred = files.infer_schema(spark, uri, "csv")
    assert inferred.fieldNames() == schemas.ORDERS_FEED.fieldNames()
    assert dict((f.name, f.dataType.typeName()) for f in inferred.fields)["price"] == "string"


# The texts below are made up to be deliberately malformed.
@pytest.mark.parametrize("line", ['{"customer_id": 1} {"customer_id": 2}', '[{"customer_id": 1}, {"customer_id": 2}]', "7", '{"customer_id": 1', '{"customer_id": 1}]',
                                  '{"customer_id": 1}] trash [', '{"customer_id": 1} trash', "{'customer_id': 1}", '{"customer_id": 1},'])
def test_json_lines_hold_one_object_each(spark, line):
    folder = local(work_dir(spark, "jsonl-one"))
    with open(f"{folder}/part.json", "w") as out:
        out.write('{"customer_id": 5}\n\n' + line + "\n")
    with pytest.raises(Exception, match="(?i)not one JSON object|malformed"):
        files.read_customers_json_lines(spark, folder).collect()


@pytest.mark.parametrize("text", ['[{"customer_id": 1}]\n[{"customer_id": 2}]', '{"customer_id": 1}', "[", " ",
                                  '[{"customer_id": 1}]] trash', '[{"customer_id": 1}] trash', '[{"customer_id": 1}],'])
def test_json_array_files_hold_one_array_each(spark, text):
    folder = local(work_dir(spark, "array-one"))
    with open(f"{folder}/part.json", "w") as out:
        out.write(text)
    with pytest.raises(Exception, match="not one JSON array"):
        files.read_customers_json_array(spark, folder).collect()


def test_csv_columns_are_bound_by_name_and_every_line_is_checked(spark):
    names = schemas.ORDERS_FEED.names[::-1]
    folder = local(work_dir(spark, "csv-names"))
    values = {"order_id": "4", "sku": "A-1", "quantity": "2"}
    with open(f"{folder}/part.csv", "w") as out:
        out.write(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    row = files.read_orders_csv(spark, folder).first()
    assert (row.order_id, row.sku, row.quantity) == (4, "A-1", 2)
    with open(f"{folder}/part.csv", "a") as out:
        out.write("only,two\n")
    for read in (lambda df: df.count(), lambda df: df.select("sku").collect()):
        with pytest.raises(Exception, match="(?i)malformed"):
            read(files.read_orders_csv(spark, folder))


def landed_texts(spark, *texts):
    """A new folder with one made-up CSV file per text; names hold characters that URIs encode."""
    folder = local(work_dir(spark, "csv-layouts"))
    for i, text in enumerate(texts):
        with open(f"{folder}/part {i}+%.csv", "w", newline="") as out:
            out.write(text)
    return folder


def test_orders_csv_of_changing_columns(spark):
    folder = landed_texts(
        spark,
        "order_id,sku,quantity\n1,A-1,2\n2,\" x,\ny\",\n",
        "quantity,channel,order_id\n5,web,3\n5,web,3\n",
        "order_id,sku,quantity\n4,,7\n",
        "order_id,channel,note\n",
        "",
        ",".join(schemas.ORDERS_FEED.names) + "\r\n7,1,B,1, 2.00,x,2024-01-01,2024-01-01 00:00:00\r\n",
    )
    rows, report = files.read_orders_csv_of_changing_columns(spark, folder)
    assert rows.columns == [*schemas.ORDERS_FEED.names, "channel", "note"]
    assert rows.schema["quantity"].dataType == schemas.ORDERS_FEED["quantity"].dataType
    found = rows.select("order_id", "sku", "quantity", "price", "updated_at", "channel", "note")
    assert sorted_rows(found) == sorted(
        [
            (1, "A-1", 2, None, None, None, None), (2, " x,\ny", None, None, None, None, None), (3, None, 5, None, None, "web", None),
            (3, None, 5, None, None, "web", None), (4, None, 7, None, None, None, None), (7, "B", 1, " 2.00", T(2024, 1, 1), None, None),
        ],
        key=repr,
    )
    changes = {(r.column_name, r.change): r.files for r in report.collect()}
    assert changes == {
        ("channel", "added"): 2, ("note", "added"): 1, ("sku", "missing"): 2, ("quantity", "missing"): 1,
        **{(name, "missing"): 4 for name in ("customer_id", "price", "status", "order_date", "updated_at")},
    }


def test_orders_csv_of_changing_columns_fails_on_misfits(spark):
    good = "order_id,quantity\n1,2\n"
    for bad in ("order_id,channel\n1\n", "order_id,channel\n1,web,x\n", "order_id,channel\nfirst,web\n"):
        rows, _ = files.read_orders_csv_of_changing_columns(spark, landed_texts(spark, good, bad))
        with pytest.raises(Exception, match="(?i)malformed"):
            rows.collect()
    with pytest.raises(files.FeedLayoutError, match="named twice"):
        files.read_orders_csv_of_changing_columns(spark, landed_texts(spark, good, "order_id,channel,channel\n1,a,b\n"))


def test_orders_csv_of_changing_columns_without_lines(spark):
    rows, report = files.read_orders_csv_of_changing_columns(spark, landed_texts(spark, ""))
    assert rows.columns == schemas.ORDERS_FEED.names
    assert rows.count() == report.count() == 0


def test_files_of_one_layout_are_listed_once(spark, tmp_path, monkeypatch):
    for name, columns in (("a", schemas.ORDERS_FEED.names), ("b", schemas.ORDERS_FEED.names[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(columns) + "\n")
    reads, read = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, *args: reads.append(args) or read(self, *args))
    files.read_orders_csv_of_changing_columns(spark, str(tmp_path))
    assert len(reads) == 2
