"""Ranked report tables for the dashboard and the written-insights context.

Repository rankings number ranges of the repo_health_metrics mart side by
side, so no task sorts all repositories.  The
contributor ranking runs over the developer mart, which grows with the
number of authors: it is cut to the top ``k`` with ``orderBy().limit(k)``
(each task keeps its own top ``k``, then the few survivors are merged)
before the rank is numbered.  Every ordering ends in a unique key, so ranks
are stable under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.numeric import display_round1, safe_ratio
from repopulse.functions.position import numbered, position_within
from repopulse.functions.text import repo_short_name

REPO_REPORT_COLUMNS = [
    "repo",
    "total_prs",
    "merged_prs",
    "avg_pr_cycle_time_hours",
    "avg_resolution_hours",
    "avg_weekly_deploys",
    "total_issues",
]

CONTRIBUTOR_COLUMNS = [
    "author_login",
    "repo",
    "total_prs",
    "merged_prs",
    "avg_cycle_time_hours",
    "merge_rate",
    "avg_review_comments",
]



def contributor_order() -> list[Column]:
    """Merge rate descending, then more pull requests, then repo and login."""
    return [
        F.col("merge_rate").desc_nulls_last(),
        F.col("total_prs").desc(),
        F.col("repo").asc(),
        F.col("author_login").asc(),
    ]


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (for small, already cut tables)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of a table of any size 1, 2, ... in ``order``."""
    return numbered(df, order, "rank").withColumn("rank", (F.col("rank") + 1).cast("int"))


def repos_by_cycle_time(repo_health: DataFrame) -> DataFrame:
    """Repositories by mean pull-request cycle time, fastest first (NULL
    first), then repo."""
    return _ranked_all(
        repo_health.select(*REPO_REPORT_COLUMNS),
        [F.col("avg_pr_cycle_time_hours").asc_nulls_first(), F.col("repo").asc()],
    )


def repos_by_deploys(repo_health: DataFrame) -> DataFrame:
    """Repositories by weekly deploys, most first, then repo."""
    return _ranked_all(
        repo_health.select(*REPO_REPORT_COLUMNS),
        [F.col("avg_weekly_deploys").desc_nulls_last(), F.col("repo").asc()],
    )


def repos_by_resolution_time(repo_health: DataFrame) -> DataFrame:
    """Repositories by mean issue resolution time, slowest first."""
    return _ranked_all(
        repo_health.select("repo", "avg_resolution_hours", "total_issues"),
        [F.col("avg_resolution_hours").desc_nulls_last(), F.col("repo").asc()],
    )


def top_contributors(developer_metrics: DataFrame, k: int = 10, min_prs: int = 5) -> DataFrame:
    """The ``k`` authors with the highest merge rate over all repositories,
    among those with at least ``min_prs`` pull requests; ties by more pull
    requests, then repo and login."""
    top = (
        developer_metrics.where(F.col("total_prs") >= int(min_prs))
        .select(*CONTRIBUTOR_COLUMNS)
        .orderBy(*contributor_order())
        .limit(int(k))
    )
    return _ranked(top, contributor_order())


def contributor_leaderboard(developer_metrics: DataFrame, k: int = 20, min_prs: int = 5) -> DataFrame:
    """The dashboard's contributor table, percentages and hours rounded to
    one place for display."""
    return top_contributors(developer_metrics, k, min_prs).select(
        F.col("author_login").alias("contributor"),
        "repo",
        "total_prs",
        display_round1(F.col("merge_rate") * F.lit(100.0)).alias("merge_rate_pct"),
        display_round1(F.col("avg_cycle_time_hours")).alias("avg_cycle_time_hrs"),
        "rank",
    )


def repo_kpi_cards(repo_health: DataFrame) -> DataFrame:
    """One headline card per repository, in deploy order: short name,
    weekly deploys with one decimal, merged pull requests."""
    return repos_by_deploys(repo_health).select(
        "repo",
        repo_short_name(F.col("repo")).alias("repo_short"),
        F.format_string("%.1f deploys/wk", display_round1(F.col("avg_weekly_deploys"))).alias(
            "deploys_text"
        ),
        F.concat(F.col("merged_prs").cast("string"), F.lit(" PRs merged")).alias("merged_text"),
        "rank",
    )


def merge_rate_vs_deploys(repo_health: DataFrame) -> DataFrame:
    """Per repository: weekly deploys, merge rate and pull requests."""
    return repo_health.select(
        "repo",
        "avg_weekly_deploys",
        safe_ratio(F.col("merged_prs"), F.col("total_prs")).alias("merge_rate"),
        "total_prs",
    )


def dashboard_panels(repo_health: DataFrame, developer_metrics: DataFrame, k: int = 20,
                     min_prs: int = 5) -> DataFrame:
    """Every entry of the dashboard's five panels with its position and
    value; the merge rates stand in the order of the weekly deploys."""
    rated = repo_health.withColumn("merge_rate", safe_ratio(F.col("merged_prs"), F.col("total_prs")))
    by_deploys = _ranked_all(rated, [F.col("avg_weekly_deploys").desc_nulls_last(), F.col("repo").asc()])
    by_cycle = _ranked_all(repo_health, [F.col("avg_pr_cycle_time_hours").asc_nulls_last(), F.col("repo").asc()])

    def panel(name: str, ranked: DataFrame, value: str, login: Column) -> DataFrame:
        return ranked.select(F.lit(name).alias("panel"), F.col("rank").cast("long").alias("position"), "repo",
                             login.cast("string").alias("author_login"), F.col(value).cast("double").alias("value"))

    nobody = F.lit(None)
    return (
        panel("weekly_deploys", by_deploys, "avg_weekly_deploys", nobody)
        .unionByName(panel("merge_rate", by_deploys, "merge_rate", nobody))
        .unionByName(panel("cycle_time", by_cycle, "avg_pr_cycle_time_hours", nobody))
        .unionByName(panel("resolution_time", repos_by_resolution_time(repo_health), "avg_resolution_hours", nobody))
        .unionByName(panel("top_contributors", top_contributors(developer_metrics, k, min_prs), "merge_rate",
                           F.col("author_login")))
    )


def dashboard_context(repo_health: DataFrame, developer_metrics: DataFrame, k: int = 10,
                      min_prs: int = 5) -> DataFrame:
    """The dashboard's text context as numbered lines, one row each, so that
    it may hold any number of repositories: these by weekly deploys, then the
    top ``k`` contributors."""
    def lines(section: str, ranked: DataFrame, columns: list[str]) -> DataFrame:
        return ranked.select(F.lit(section).alias("section"), "rank",
                             F.concat_ws(" | ", *[_fmt(c) for c in columns]).alias("line"))

    return lines("repositories", repos_by_deploys(repo_health), REPO_REPORT_COLUMNS).unionByName(
        lines("contributors", top_contributors(developer_metrics, k, min_prs), CONTRIBUTOR_COLUMNS))


# Heading and glossary of the insight context, in the order they appear.
CONTEXT_REPO_HEADING = "Repositories, quickest to merge first"
CONTEXT_CONTRIBUTOR_HEADING = "Authors whose pull requests are merged most often"
CONTEXT_GLOSSARY = (
    "How to read the figures\n"
    "* avg_weekly_deploys counts merged pull requests over the last 12 weeks, a stand-in for deployments.\n"
    "* avg_pr_cycle_time_hours and avg_resolution_hours leave out whatever is still open.\n"
    "* merge_rate runs from 0 to 1; open pull requests lower it.\n"
    "* NULL means that there was nothing to average."
)


def _fmt(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def insight_context(repo_health: DataFrame, developer_metrics: DataFrame, k: int = 10, min_prs: int = 5,
                    group: Column | None = None, part_lines: int = 200) -> DataFrame:
    """The text handed to a language model for written insights: repository
    health ranked by cycle time, the top ``k`` contributors and a glossary.

    ``group``, an expression over ``repo`` such as its owner, gives every group
    a text of its own; by default there is one, 'all'.  A text comes in parts
    of at most ``part_lines`` repositories, so no task and no prompt has to
    hold them all.  Returns ``context_group``, ``part`` (from 1), ``repos`` and
    ``contributors`` (line counts; contributors stand in the first part) and
    ``context``.
    """
    name = F.lit("all") if group is None else group
    ranked = repos_by_cycle_time(repo_health).withColumn("context_group", name)
    if group is None:
        ranked = ranked.withColumn("place", F.col("rank"))
    else:
        ranked = position_within(ranked, ["context_group"], F.floor(F.col("rank") / 4096), [F.col("rank")], "place").withColumn("place", F.col("place") + 1)

    def lines(section: int, rows: DataFrame, part: Column, columns: list[str]) -> DataFrame:
        line = F.concat_ws(" | ", F.col("place").cast("string"), *[_fmt(c) for c in columns])
        return rows.select("context_group", part.cast("int").alias("part"),
                           F.struct(F.lit(section).alias("section"), F.col("place").cast("long").alias("place"), line.alias("line")).alias("item"))

    best = F.row_number().over(Window.partitionBy("context_group").orderBy(*contributor_order()))
    top = developer_metrics.where(F.col("total_prs") >= min_prs).withColumn("context_group", name).withColumn("place", best).where(F.col("place") <= k)
    items = lines(1, ranked, F.floor((F.col("place") - 1) / part_lines) + 1, REPO_REPORT_COLUMNS).unionByName(
        lines(2, top, F.lit(1), CONTRIBUTOR_COLUMNS))

    def section(no: int, heading: str, columns: list[str]) -> Column:
        found = F.transform(F.filter("items", lambda s: s["section"] == no), lambda s: s["line"])
        return F.when(F.size(found) > 0, F.concat_ws("\n", F.lit(heading), F.lit(" | ".join(["rank", *columns])), F.array_join(found, "\n")))

    return (
        items.groupBy("context_group", "part")
        .agg(
            F.count_if(F.col("item.section") == 1).alias("repos"),
            F.count_if(F.col("item.section") == 2).alias("contributors"),
            F.array_sort(F.collect_list("item")).alias("items"),
        )
        .select("context_group", "part", "repos", "contributors", F.concat_ws(
            "\n\n",
            section(1, CONTEXT_REPO_HEADING, REPO_REPORT_COLUMNS),
            section(2, CONTEXT_CONTRIBUTOR_HEADING, CONTRIBUTOR_COLUMNS),
            F.lit(CONTEXT_GLOSSARY),
        ).alias("context"))
    )
