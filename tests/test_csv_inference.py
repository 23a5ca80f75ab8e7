"""Types inferred for headed CSV lines that the tests make up."""

from __future__ import annotations

import pytest

from flowsieve.sources.flow_lines import infer_csv

LINES = ["small,large,number,text,nothing,mixed", "1,3000000000, 1.5 ,a,,7", "-2,5,2e3,8,NA,x", "", "small,large,number,text,nothing,mixed",
         "NA,,3", "4,6,7,b,,9,too many"]


@pytest.mark.parametrize("end", ["", "\r"])
def test_types_and_values(spark, end):
    rows = [("f", n, line + end) for n, line in enumerate(LINES, 1)]
    got = infer_csv(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [t for _, t in got.dtypes] == ["string", "bigint", "int", "bigint", "double", "string", "int", "string"]
    assert [tuple(r)[1:] for r in got.orderBy("line_no").collect()] == [
        (2, 1, 3_000_000_000, 1.5, "a", None, "7"), (3, -2, 5, 2000.0, "8", None, "x"),
        (6, None, None, 3.0, None, None, None), (7, 4, 6, 7.0, "b", None, "9")]


def test_no_header(spark):
    with pytest.raises(ValueError, match="header"):
        infer_csv(spark.createDataFrame([("f", 2, "1,2")], "file_name string, line_no long, line string"))
