"""Forecast each skill's and job family's share of open roles."""

from pyspark.sql import DataFrame

from hiretide.functions.dates import week_start
from hiretide.functions.sql import collection_literal, to_columns
from hiretide.operators.history import PostingHistory
from hiretide.schemas import VERSION_KEY
from hiretide.sources.scratch import materialize

WEEKS_AHEAD = 4
# The z-score for a two-sided 90% prediction interval.
_Z_90 = 1.645


def compute_weekly_shares(history: PostingHistory) -> DataFrame:
    """Compute the share of open roles per week, `kind` (skill or job_family) and `name`.

    A role counts towards a week if it is listed on any day of that week, along with every skill
    it mentions at the time. The history must have been created with a taxonomy.
    """
    week_expr = week_start("snapshot_date") + " AS week_start"
    weekly_listings = (
        history.listed()
        .selectExpr(*VERSION_KEY, "ats", "company_token", week_expr)
        .distinct()
    )
    dimensions_expr = """inline(concat(
        array(struct('all' AS kind, '' AS name), struct('job_family' AS kind, job_family AS name)),
        transform(matches, found -> struct('skill' AS kind, found.skill AS name))
    ))"""
    counts = materialize(
        history.expand(weekly_listings)
        .filter("title IS NOT NULL")
        .selectExpr("week_start", "requisition_key", dimensions_expr)
        .groupBy("week_start", "kind", "name")
        .agg(*to_columns("count(DISTINCT requisition_key) AS roles"))
    )
    totals = (
        counts.filter("kind = 'all'")
        .selectExpr("week_start", "roles AS open_roles")
        .collect()
    )
    totals_literal = collection_literal(
        [row.asDict() for row in totals],
        "ARRAY<STRUCT<week_start: DATE, open_roles: BIGINT>>",
    )
    return (
        counts.filter("kind != 'all'")
        .selectExpr("kind", "name")
        .distinct()
        .selectExpr("*", f"inline({totals_literal})")
        .join(counts, ["kind", "name", "week_start"], "left")
        .selectExpr("* EXCEPT (roles)", "nvl(roles, 0) / open_roles AS share")
    )


def forecast_shares(shares: DataFrame, weeks_ahead: int = WEEKS_AHEAD) -> DataFrame:
    """Forecast `compute_weekly_shares` output with a 90% prediction interval (`lower`, `upper`).

    Each share is modelled as a random walk with drift. The drift is the mean weekly change, shrunk
    towards zero to the extent that noise could explain it. The interval widens with the variance
    of past changes, and is never narrower than the sampling error for the number of open roles.
    """
    window_spec = "OVER (PARTITION BY kind, name ORDER BY week_start)"
    changes = shares.selectExpr(
        "*",
        f"share - lag(share) {window_spec} AS change",
        f"datediff(week_start, lag(week_start) {window_spec}) / 7 AS weeks",
    )
    trend_stats = changes.groupBy("kind", "name").agg(
        *to_columns(
            "max(struct(week_start, share, open_roles)) AS last",
            "nvl(sum(weeks), 1) AS weeks",
            "nvl(sum(change) / sum(weeks), 0) AS mean_change",
            "nvl(avg(change * change / weeks), 0) AS variance",
        )
    )
    shrinkage_factor = (
        "greatest(0, 1 - try_divide(variance / weeks, mean_change * mean_change))"
    )
    smoothed_share = "((last.share * last.open_roles + 1) / (last.open_roles + 2))"
    sampling_variance = f"{smoothed_share} * (1 - {smoothed_share}) / last.open_roles"
    horizons = trend_stats.selectExpr(
        "*", f"explode(sequence(1, {weeks_ahead})) AS weeks_ahead"
    )
    forecasts = horizons.selectExpr(
        "*",
        f"least(1, greatest(0, last.share + weeks_ahead * mean_change * {shrinkage_factor})) AS forecast",
        f"{_Z_90} * sqrt(greatest(variance * weeks_ahead, {sampling_variance})) AS margin",
    )
    return forecasts.selectExpr(
        "kind",
        "name",
        "date_add(last.week_start, 7 * weeks_ahead) AS week_start",
        "weeks_ahead",
        "last.share AS last_share",
        "forecast AS forecast_share",
        "greatest(0, forecast - margin) AS lower",
        "least(1, forecast + margin) AS upper",
    )
