"""Tables read from comma-separated files."""

import os

from pyspark.sql import types as T

from txnguard.sources.csv_files import read_csv_files


def test_quotes_line_breaks_spaces_and_missing_values(spark, scratch):
    # made-up rows with awkward text
    with open(os.path.join(scratch, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('name,id,price\n" a, ""b""\nc ",1,0.1\n"",2,NaN\nNA,,5\nna ,4,1.0E10\n')
    schema = T.StructType.fromDDL("id bigint, name string, price double")
    rows = sorted(read_csv_files(spark, scratch, schema).collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in rows] == [
        (1, ' a, "b"\nc ', 0.1), (2, None, None), (4, "na ", 1e10), (None, None, 5.0)]
