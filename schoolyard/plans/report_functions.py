"""Reports with arguments as Spark SQL table functions.

``register_report_functions`` makes ``SELECT * FROM early_arrivals('08:30:00', 5)`` work
beside the tables, with the caller's own values. Each function is a query over the
registered tables, which Spark inlines and optimises with the query around it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.tables import Tables

_BLOCK = "nullif(regexp_extract({0}, '^(.+?)(?=[0-9])', 1), '')"
_SHARE = "cast(round(100 * cast(count_if({0}) as decimal(20)) / count(*)) as bigint)"

#: Each function: its arguments, its columns and its query.
FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "stayed_all_day": (
        "in_date date", "peer_nickname string",
        "SELECT peer FROM time_tracking WHERE date = in_date GROUP BY peer HAVING max(state) = 1"),
    "finished_block": (
        "block string", "peer string, day date",
        # One row for each pair of a passed review and a passed autotest of a check.
        f"""WITH final AS (SELECT max(title) AS task FROM tasks WHERE {_BLOCK.format('title')} = block),
            reviewed AS (SELECT check_id, count(*) AS n FROM p2p WHERE state = 'Success' GROUP BY check_id),
            tested AS (SELECT check_id, count(*) AS n FROM verter WHERE state = 'Success' GROUP BY check_id)
            SELECT peer, date FROM (
                SELECT peer, date, explode(array_repeat(0, cast(reviewed.n * tested.n AS int)))
                FROM checks JOIN final USING (task) JOIN reviewed ON reviewed.check_id = id JOIN tested ON tested.check_id = id)"""),
    "block_participation": (
        "block1 string, block2 string",
        "started_block_1 bigint, started_block_2 bigint, started_both_blocks bigint, didnt_start_any_block bigint",
        f"""WITH started AS (SELECT peer, collect_set({_BLOCK.format('task')}) AS blocks FROM checks GROUP BY peer),
            flags AS (SELECT coalesce(array_contains(blocks, block1), false) AS one, coalesce(array_contains(blocks, block2), false) AS two
                      FROM peers LEFT JOIN started ON peer = nickname)
            SELECT {_SHARE.format('one')}, {_SHARE.format('two')}, {_SHARE.format('one AND two')}, 100 - {_SHARE.format('one OR two')}
            FROM flags HAVING count(*) > 0"""),
    "completed_two_not_third": (
        "task1 string, task2 string, task3 string", "peer string",
        """SELECT peer FROM (SELECT peer, collect_set(task) AS awarded FROM checks LEFT SEMI JOIN xp ON xp.check_id = checks.id GROUP BY peer)
           WHERE array_contains(awarded, task1) AND array_contains(awarded, task2) AND NOT array_contains(awarded, task3)"""),
    "lucky_days": (
        "n int", "day date",
        """WITH passed AS (SELECT check_id, count(*) AS results FROM p2p WHERE state = 'Success' GROUP BY check_id),
           awards AS (SELECT check_id, xp_amount, count(*) AS awards FROM xp GROUP BY check_id, xp_amount)
           SELECT date FROM checks JOIN passed ON passed.check_id = id JOIN awards ON awards.check_id = id JOIN tasks ON title = task
           WHERE xp_amount >= 0.8 * max_xp GROUP BY date HAVING sum(results * awards) >= n"""),
    "early_arrivals": (
        "before string, least int", "peer string",
        """SELECT peer FROM time_tracking WHERE time < unix_micros(cast(concat('1970-01-01 ', before, ' UTC') AS timestamp))
           GROUP BY peer HAVING count(*) >= least"""),
    "frequent_exits": (
        "days int, least int, as_of date", "peer string",
        """SELECT peer FROM (SELECT peer, date, count(*) AS exits FROM time_tracking
                             WHERE state = 2 AND date > date_sub(as_of, days) GROUP BY peer, date)
           WHERE exits >= least GROUP BY peer, exits"""),
}


def register_report_functions(spark: SparkSession, folder: str) -> list[str]:
    """Register the tables as views and the functions over them; returns their names."""
    Tables(spark, folder).register_views()
    for name, (arguments, columns, query) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE({columns}) RETURN {query}")
    return list(FUNCTIONS)
