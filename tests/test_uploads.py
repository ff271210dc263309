"""Compare the load queries with a plain Python reference that reads the uploads sequentially."""

import re
from decimal import Decimal

import pytest
from tablework.plans.loads.offers import csv_price_merge
from tablework.streaming.files import stream_csv_load
from tests.plain_readers import parse_goods_csv, csv_records, is_valid_header
from tests.support import assert_rows_equal, read_sample_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def uploads(folder, file_type):
    matching_uploads = [
        upload
        for upload in read_sample_rows(folder, "upload_files")
        if upload["file_type"] == file_type
    ]
    return sorted(matching_uploads, key=lambda upload: upload["file_id"])


def test_stream_csv_load_matches_reference(spark, rough_dir):
    expected = []
    for upload in filter(lambda upload: upload["body"], uploads(rough_dir, "csv")):
        rows, has_valid_header = parse_goods_csv(upload), is_valid_header(
            (csv_records(upload) or [[]])[0]
        )
        prices = [row[3] or 0 for row in rows if row]
        expected.append(
            (
                upload["file_id"],
                has_valid_header,
                len(prices),
                rows.count(None),
                sum(prices),
            )
        )
    assert_rows_equal(stream_csv_load(spark, rough_dir), expected)


def test_csv_price_merge_matches_reference(spark, rough_dir):
    goods = {row["goods_id"]: row for row in read_sample_rows(rough_dir, "goods")}
    expected = {
        key: (key, row["goods_name"], row["supplier_price"], None, "kept")
        for key, row in goods.items()
    }
    for upload in uploads(rough_dir, "csv"):
        header, *records = csv_records(upload) or [[]]
        has_valid_header = (
            header.count("goods_id") == header.count("supplier_price") == 1
        )
        for fields in (
            dict(zip(header, record))
            for record in records
            if has_valid_header and len(record) == len(header)
        ):
            if re.fullmatch(
                r"[0-9]+ [0-9]{1,16}(\.[0-9]{1,2})?",
                f"{fields['goods_id']} {fields['supplier_price']}",
            ):
                key, price = int(fields["goods_id"]), Decimal(fields["supplier_price"])
                name, outcome = (
                    (goods[key]["goods_name"], "updated")
                    if key in goods
                    else (None, "inserted")
                )
                expected[key] = key, name, price, upload["file_id"], outcome
    assert_rows_equal(csv_price_merge(spark, rough_dir), expected.values())
