"""CSV import: kinds decided by every value, types of the saved table, and reruns."""

from __future__ import annotations

import tempfile

import pytest

from tidemark.plans.csv_import import import_csv
from tidemark.session import fresh_database


def csv_folder(columns: dict[str, list[str]], files: int = 1) -> str:
    """A folder of CSV files with a header; the values are made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [",".join(r) for r in zip(*columns.values())]
    for i in range(files):
        with open(f"{folder}/{i}.csv", "w") as file:
            file.write("\n".join([",".join(columns), *rows[i::files]]) + "\n")
    return folder


@pytest.mark.parametrize("values, kind, stored", [
    (["1", " -2 ", "", "+3", "007"], "integer", "bigint"),
    (["1", "12345678901234567890"], "integer", "decimal(38,0)"),
    (["1" * 39, "2"], "integer", "string"),
    (["1", "2.", ".5", "-1.5e-7", "NaN", "-Infinity"], "number", "double"),
    (["1.0", "2d"], "text", "string"),
    (["2024-02-29", "", " 2023-12-31 "], "date", "date"),
    (["2023-02-29", "2023-12-31"], "text", "string"),
    (["2024-02-29", "2024-02-29 10:11:12", "2024-02-29T10:11:12.123Z"], "timestamp", "timestamp"),
    (["2024-02-29 25:00:00", "2024-02-29"], "text", "string"),
    (["2024-02-29", "12"], "text", "string"),
    (["2024", "1999"], "integer", "bigint"),
    (["", " ", ""], "text", "string"),
])
def test_kind_of_a_column(spark, values, kind, stored):
    folder = csv_folder({"id": ["x"] * len(values), "v": values})
    table = f"{fresh_database(spark, 'csv')}.t"
    rows = import_csv(spark, folder, table).collect()
    filled = sum(bool(v.strip()) for v in values)
    assert [tuple(r) for r in rows] == [(1, "id", "text", len(values), len(values)), (2, "v", kind, filled, len(values))]
    assert dict(spark.table(table).dtypes)["v"] == stored
    if kind != "text":
        assert spark.table(table).where("v is not null").count() == filled


def test_one_misfit_in_the_last_row_decides_and_a_rerun_replaces(spark):
    table = f"{fresh_database(spark, 'csv')}.t"
    numbers = [str(i) for i in range(5000)]
    assert import_csv(spark, csv_folder({"a b": numbers, "c": numbers}, 3), table).first()["kind"] == "integer"
    rows = import_csv(spark, csv_folder({"a b": [*numbers, "n/a"], "c": [*numbers, "1"]}, 1), table).collect()
    assert [(r["column"], r["kind"], r["rows"]) for r in rows] == [("a b", "text", 5001), ("c", "integer", 5001)]
    assert spark.table(table).count() == 5001 and spark.table(table).columns == ["a b", "c"]


def test_a_format_that_is_not_installed_fails_before_reading(spark):
    with pytest.raises(RuntimeError, match="Delta"):
        import_csv(spark, "/no/such/folder", provider="delta")
