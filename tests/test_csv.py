"""Reading CSV files whose columns are named by a header; all content is made up."""

from __future__ import annotations

from obsflow.sources.tables import read_csv_infer


def test_header_names_lose_their_blanks_and_values_keep_theirs(spark, tmp_path):
    path = tmp_path / "bridges.csv"
    path.write_text('bridge ,\tlanes,  toll,opened\n Old Span,2,1.5,1931-05-01\n"Quay, north",4,,1988-10-12\n')
    df = read_csv_infer(spark, str(path))
    assert df.columns == ["bridge", "lanes", "toll", "opened"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int", "double", "date"]
    assert [r.bridge for r in df.orderBy("lanes").collect()] == [" Old Span", "Quay, north"]
    assert [r.toll for r in df.orderBy("lanes").collect()] == [1.5, None]


def test_named_types_replace_inferred_ones(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("code,  floor\n007,1\n010,2\n")
    assert [r.code for r in read_csv_infer(spark, str(path), types={"code": "string"}).collect()] == ["007", "010"]
