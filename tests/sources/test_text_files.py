"""Tests for loading text files from disk. Malformed lines are synthetic."""

import pytest
from foldsmith.jobs import lenses
from foldsmith.sources.plain_csv import read_numbered_csv


def test_csv_reader_infers_types_normalises_column_names_and_assigns_ids(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'pH,Free Sulfur,note,void\nNA, 7,"one, two",\n3.5,,3,nan\n'
    )
    (tmp_path / "b.csv").write_text(
        "pH,Free Sulfur,note,void\n3,N/A,null,\n-inf,1,x,\n"
    )
    df = read_numbered_csv(spark, str(tmp_path), "id")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,ph:double,free_sulfur:bigint,note:string,void:double>"
    )
    assert sorted(df.collect()) == [
        (0, None, 7, "one, two", None),
        (1, 3.5, None, "3", None),
        (2, 3.0, None, None, None),
        (3, float("-inf"), 1, "x", None),
    ]


def expected_lens_recommendation(age, prescription, astigmatic, tear_rate):
    """Return the expected label using the rules of the classic 24-row lenses dataset (Cendrowska, 1987)."""
    if tear_rate == "reduced":
        return "no lenses"
    if astigmatic == "yes":
        return "hard" if age == "young" or prescription == "myope" else "no lenses"
    return "no lenses" if (age, prescription) == ("presbyopic", "myope") else "soft"
