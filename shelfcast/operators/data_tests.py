"""Run data quality tests stored as SQL text."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.keys import all_not_null
from shelfcast.functions.rows import create_local_df
from shelfcast.session import run_in_parallel

# Nodes in an analysed plan that can cause side effects: script transforms and Java reflection calls.
_SIDE_EFFECTS = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
# Nodes in an analysed plan that read a table or view.
_TABLE_RELATIONS = re.compile(
    r'"class":"[\w.]+\.(LogicalRelation|HiveTableRelation|DataSourceV2Relation|View)"'
)
_QUOTED_OR_COMMENT = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""", re.DOTALL
)


class _TestResult(NamedTuple):
    sql_text: str
    failed_rows: int | None
    error: str | None


def run_data_tests(tests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each test with the number of offending rows it finds in `tables`, its status and any `error`.

    A test that isn't one read-only query, or can't run, is 'broken' and doesn't stop the others. An
    ERROR test that doesn't pass is `blocking`. Only the distinct query texts are fetched; every one runs
    as a Spark job of its own.
    """
    spark = tests.sparkSession
    queries = [
        row.sql_text
        for row in tests.filter(all_not_null("sql_text"))
        .select("sql_text")
        .distinct()
        .collect()
    ]
    results = run_in_parallel(
        spark, lambda query: _run_test(spark, query, tables), queries
    )
    results_df = create_local_df(
        spark, results, "sql_text string, failed_rows bigint, error string"
    )
    return tests.join(results_df, "sql_text", "left").selectExpr(
        "test_name",
        "severity",
        "failed_rows",
        "CASE WHEN failed_rows = 0 THEN 'passed' WHEN failed_rows > 0 THEN 'failed' ELSE 'broken' END AS status",
        "severity <=> 'ERROR' AND NOT failed_rows <=> 0 AS blocking",
        "if(sql_text IS NULL, 'the test has no query', error) AS error",
    )


def _run_test(
    spark: SparkSession, sql_text: str, tables: Mapping[str, DataFrame]
) -> _TestResult:
    try:
        return _TestResult(
            sql_text, _query_failing_rows(spark, sql_text, tables).count(), None
        )
    except (PySparkException, Py4JJavaError, PermissionError) as error:
        return _TestResult(sql_text, None, str(error).strip().splitlines()[0])


def _query_failing_rows(
    spark: SparkSession, sql_text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the test's failing rows, binding `tables` as query-scoped CTEs rather than session views."""
    query = _strip_trailing_semicolons(sql_text)
    _validate_query(spark, query, tables)
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **tables)


def _strip_trailing_semicolons(sql_text: str) -> str:
    """Strip trailing semicolons, along with any surrounding whitespace and comments."""
    without_comments = _QUOTED_OR_COMMENT.sub(
        lambda match: match[1] or " " * len(match[0]), sql_text
    )
    end = len(without_comments.rstrip("; \t\r\n"))
    return sql_text[:end] if ";" in without_comments[end:] else sql_text


def _validate_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> None:
    """Raise unless `query` is a single query that reads only `tables` and has no side effects.

    The query is analysed against stub tables in an isolated session with no temp views and SQL on files disabled.
    Any table relation left in the plan must therefore come from outside `tables`.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    # `sql` executes commands eagerly, so first check that the text parses as a query.
    session._jsparkSession.sessionState().sqlParser().parseQuery(query)

    def build_stub_cte(name: str) -> str:
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in tables[name].dtypes
        )
        return f"{name} AS (SELECT {columns})"

    stubbed_df = session.sql(
        f"WITH {', '.join(map(build_stub_cte, tables))} SELECT * FROM (\n{query}\n)"
    )
    plan = stubbed_df._jdf.queryExecution().analyzed().toJSON()
    if _SIDE_EFFECTS.search(plan):
        raise PermissionError("a test may not run scripts or call Java methods")
    if _TABLE_RELATIONS.search(plan):
        raise PermissionError("a test may read only the dimensions and facts")


def blocking_alerts(results: DataFrame) -> DataFrame:
    """Return one alert for each blocking test result."""
    message = F.coalesce(
        "error", F.concat(F.col("failed_rows").cast("string"), F.lit(" offending rows"))
    )
    return results.filter("blocking").select(
        "test_name", "status", message.alias("message")
    )
