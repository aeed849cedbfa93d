"""Helper for comparing a corpus query's result with its DuckDB SQL equivalent."""

from tests.support.frames import assert_same_rows, run_sql


def assert_matches_sql(result_df, data_dir, statement):
    columns, expected = run_sql(data_dir, statement, ["documents", "pages"])
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
