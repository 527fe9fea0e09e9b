"""Types found from the fields of CSV extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from turnstile.sources import untyped
from turnstile.sources.untyped import load_untyped


def test_every_column_is_kept_with_the_type_of_its_fields(spark, tmp_path):
    source = tmp_path / "raw" / "People"
    source.mkdir(parents=True)
    (source / "a.csv").write_text(
        "id,share,long,flag,hired,seen,note,empty,HireDate,padded,big,mixed\n"
        '1,0.5,9223372036854775808,TRUE,2024-02-29,2024-01-05 10:00:00.123456,"two\nlines, ""quoted""",,2024-13-01, 7,99999999999999999999999999999999999999.5,12\n'
        '"2",12,1,false,2023-01-01,2024-01-05 10:00,,"",2024-01-31,8,1,2024-01-01\n'
    )
    (source / "b.csv").write_text("flag,id,extra\nFalse,-3,.25\n")
    for _ in range(2):
        report = load_untyped(spark, str(tmp_path / "raw"), str(tmp_path / "typed"), ["People"])
    assert {r.column_name: (r.data_type, r.null_values) for r in report.collect()} == {
        "id": ("bigint", 0), "share": ("decimal", 1), "long": ("decimal", 1), "flag": ("boolean", 0), "hired": ("date", 1),
        "seen": ("timestamp", 1), "note": ("string", 2), "empty": ("string", 3), "HireDate": ("date", 2), "padded": ("string", 1),
        "big": ("string", 1), "mixed": ("string", 1), "extra": ("decimal", 2),
    }
    assert {r.table_name for r in report.collect()} == {"people"}
    rows = {r.id: r for r in spark.read.parquet(str(tmp_path / "typed" / "People")).collect()}
    assert set(rows) == {1, 2, -3}
    assert rows[1].note == 'two\nlines, "quoted"'
    assert (rows[1].share, rows[2].share, rows[-3].extra) == (Decimal("0.5"), Decimal("12.0"), Decimal("0.25"))
    assert rows[1].long == Decimal("9223372036854775808")
    assert rows[1].seen == dt.datetime(2024, 1, 5, 10, 0, 0, 123456)
    assert (rows[1].padded, rows[1].flag, rows[-3].flag) == (" 7", True, False)


def test_all_rows_are_tested_only_for_the_types_that_the_first_ones_leave(spark, monkeypatch):
    n = 3 * untyped.FIRST_ROWS
    rows = spark.range(n, numPartitions=1).selectExpr(
        "string(id) id", "concat(id, 'x') name", "string(id / 4) share", "'2024-01-05' day",
        f"if(id < {n - 1}, string(id), '0.25') late", f"if(id < {n - 1}, string(id), 'none') note", "string(null) empty",
    )
    passes, fits = [], untyped._fits
    monkeypatch.setattr(untyped, "_fits", lambda text, kinds: passes.append(kinds) or fits(text, kinds))
    types = untyped.column_types(rows)
    assert types == {"id": "bigint", "name": "string", "share": "decimal(5,2)", "day": "date", "late": "decimal(6,2)", "note": "string", "empty": "string"}
    assert list(types) == rows.columns
    assert passes[1] == {"id": ["bigint"], "share": ["decimal"], "day": ["date"], "late": ["bigint"], "note": ["bigint"], "empty": ["boolean"]}
    assert passes[2] == {"late": ["decimal"], "note": ["decimal"]}
