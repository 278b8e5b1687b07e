"""Analyze the job scheduler's export: launched programs, job dependencies and downstream impact."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    exists,
    explode,
    hour,
    isnull,
    last_day,
    left,
    length,
    lit,
    make_dt_interval,
    min_by,
    minute,
    nullif,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    weekday,
    when,
)

from tallyhouse.functions.text import matches, trim_whitespace, word
from tallyhouse.functions.times import day, seconds_between
from tallyhouse.operators.control_lists import is_enabled, program
from tallyhouse.operators.graphs import (
    find_connected_components,
    find_longest_paths,
    find_nearest_origins,
)
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.sources.folders import materialized

# The job attributes to pivot, and the suffix that marks a condition as a dependency on another job.
ATTRIBUTES = (
    "CMDLINE",
    "DAYSCAL",
    "DESCRIPTION",
    "INCOND",
    "MONTH",
    "TIMEFROM",
    "TIMEUNTIL",
)
SUCCESS_SUFFIX = "-OK"

_MINUTES_PER_DAY = 1440


def pivot_job_attributes(attributes: DataFrame) -> DataFrame:
    """Pivot to one row per job, with each attribute's distinct values sorted and comma-separated.

    Values are deduplicated before the shuffle, so each job's aggregation buffer holds only its output values.
    """

    def concat_distinct_values(name: str) -> Column:
        values = collect_set(when(col("attr_name") == name, col("attr_value")))
        return when(size(values) > 0, array_join(sort_array(values), ",")).alias(
            name.lower()
        )

    return attributes.groupBy("application", "job_group", "job_name").agg(
        *map(concat_distinct_values, ATTRIBUTES)
    )


def get_distinct_jobs(attributes: DataFrame) -> DataFrame:
    return attributes.select("job_name").distinct()


def extract_job_programs(attributes: DataFrame) -> DataFrame:
    """Extract distinct (``job_name``, ``program_id``) pairs from job command lines."""
    commands = attributes.filter(col("attr_name") == "CMDLINE")
    return (
        commands.select("job_name", word("attr_value", 3).alias("program_id"))
        .dropna()
        .distinct()
    )


def extract_declared_dependencies(attributes: DataFrame) -> DataFrame:
    """Extract distinct (``job_name``, ``awaited_job``) pairs. The upstream job is not required to exist."""
    condition = word("attr_value", 1)
    upstream_job = left(condition, length(condition) - len(SUCCESS_SUFFIX))
    dependencies = attributes.filter(
        (col("attr_name") == "INCOND") & condition.like(f"_%{SUCCESS_SUFFIX}")
    )
    return dependencies.select("job_name", upstream_job.alias("awaited_job")).distinct()


def _build_dependency_edges(attributes: DataFrame) -> DataFrame:
    """Build edges from upstream jobs to their dependents, dropping dependencies on unknown jobs."""
    resolved = skew_safe_join(
        extract_declared_dependencies(attributes),
        get_distinct_jobs(attributes).toDF("awaited_job"),
        ["awaited_job"],
    )
    return resolved.toDF("node", "via")


def classify_job_dependencies(attributes: DataFrame) -> DataFrame:
    """Classify each dependency as 'ok', 'self' or 'unknown', and count the jobs that share its upstream job."""
    dependencies = extract_declared_dependencies(attributes)
    known_jobs = get_distinct_jobs(attributes).select(
        col("job_name").alias("awaited_job"), lit(True).alias("known")
    )
    upstream_jobs = (
        dependencies.groupBy("awaited_job")
        .agg(count("*").alias("waiting_jobs"))
        .join(known_jobs, "awaited_job", "left")
    )
    status = (
        when(col("job_name") == col("awaited_job"), "self")
        .when(col("known"), "ok")
        .otherwise("unknown")
    )
    return skew_safe_join(dependencies, upstream_jobs, ["awaited_job"]).select(
        *dependencies.columns, status.alias("status"), "waiting_jobs"
    )


def compute_dependency_levels(attributes: DataFrame) -> DataFrame:
    """Compute each job's ``wave``: the length of its longest upstream chain, or null if a cycle blocks it."""
    nodes = get_distinct_jobs(attributes).toDF("node")
    edges = materialized(_build_dependency_edges(attributes))
    levels = find_longest_paths(
        nodes.withColumn("length", lit(0)), edges.withColumn("length", lit(1))
    )
    return (
        nodes.join(edges.groupBy("node").count(), "node", "left")
        .join(levels, "node", "left")
        .select(
            col("node").alias("job_name"),
            coalesce("count", lit(0)).alias("awaited_count"),
            col("length").alias("wave"),
            isnull("length").alias("blocked"),
        )
    )


def compute_critical_path(attributes: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Compute each unblocked job's earliest start and finish, and the upstream job that finishes last."""
    duration = seconds_between(col("run_start"), col("latest_end"))
    job_runs = skew_safe_join(
        extract_job_programs(attributes), latest_runs, ["program_id"]
    )
    job_durations = materialized(
        job_runs.select("job_name", duration.alias("length"))
        .union(attributes.select("job_name", lit(0)))
        .groupBy(col("job_name").alias("node"))
        .agg(F.max("length").alias("length"))
    )
    edges = materialized(_build_dependency_edges(attributes))
    finish_times = find_longest_paths(
        job_durations, skew_safe_join(edges, job_durations, ["node"])
    ).withColumnRenamed("length", "finish")
    critical_jobs = (
        skew_safe_join(edges, finish_times.withColumnRenamed("node", "via"), ["via"])
        .groupBy("node")
        .agg(min_by("via", struct(-col("finish"), "via")).alias("critical_job"))
    )
    return (
        finish_times.join(job_durations, "node")
        .join(critical_jobs, "node", "left")
        .select(
            col("node").alias("job_name"),
            col("length").alias("own_seconds"),
            (col("finish") - col("length")).alias("start_seconds"),
            col("finish").alias("finish_seconds"),
            "critical_job",
        )
    )


def find_impacted_jobs(attributes: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Find jobs whose program failed its latest run and their downstream jobs, each with the nearest failed job."""
    failed_programs = latest_runs.filter("last_failed").select("program_id")
    failed_jobs = get_distinct_jobs(
        skew_safe_join(
            extract_job_programs(attributes), failed_programs, ["program_id"]
        )
    ).toDF("node")
    impacted_jobs = find_nearest_origins(
        failed_jobs, _build_dependency_edges(attributes).withColumn("length", lit(1))
    )
    return impacted_jobs.toDF("job_name", "hops", "cause_job")


def assign_migration_groups(attributes: DataFrame) -> DataFrame:
    """Group jobs by connected component of the dependency graph, naming each group after its minimum job name."""
    labels = find_connected_components(
        _build_dependency_edges(attributes)
    ).withColumnRenamed("node", "job_name")
    jobs = (
        get_distinct_jobs(attributes)
        .join(labels, "job_name", "left")
        .withColumn("label", coalesce("label", "job_name"))
    )
    groups = jobs.groupBy("label").agg(
        F.min("job_name").alias("group_name"), count("*").alias("group_size")
    )
    return skew_safe_join(jobs, groups, ["label"]).drop("label")


def audit_schedule_catalog(
    catalog: DataFrame, attributes: DataFrame, latest_runs: DataFrame
) -> DataFrame:
    """Reconcile programs across the catalog, schedule and run log, flagging missing or disabled entries."""
    cataloged = catalog.groupBy(program().alias("program_id")).agg(
        count("*").alias("listed_count"), count_if(is_enabled()).alias("enabled_count")
    )
    scheduled = (
        extract_job_programs(attributes)
        .groupBy("program_id")
        .agg(count("*").alias("scheduled_jobs"))
    )
    logged = latest_runs.select(
        "program_id", "runs", col("run_start").alias("last_run_start")
    )
    status = (
        when(col("listed_count") == 0, "unlisted")
        .when(col("enabled_count") == 0, "disabled")
        .when(col("scheduled_jobs") == 0, "unscheduled")
        .when(col("runs") == 0, "never_run")
        .otherwise("ok")
    )
    programs = cataloged.join(scheduled, "program_id", "full").join(
        logged, "program_id", "full"
    )
    return (
        programs.filter(col("program_id") != "").fillna(0).withColumn("status", status)
    )


def audit_scheduled_runs(
    attributes: DataFrame, runs: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Check whether a run started within the scheduled window for each job, program and due date.

    ``runs`` must be distinct. A window ends on its due date or the next day, so each due date joins to a single row
    of per-minute run counts for those two days. This avoids join fan-out for programs that run frequently or are
    launched by many jobs.
    """
    if date.fromisoformat(str(start_date)) > date.fromisoformat(str(end_date)):
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    run_start = col("run_start")
    days_late = col("days_late")
    minute_offset = (
        days_late * _MINUTES_PER_DAY + hour(run_start) * 60 + minute(run_start)
    )
    start_counts = (
        runs.withColumn("days_late", explode(lit([0, 1])))
        .groupBy(
            "program_id",
            date_sub(run_start.cast("date"), days_late).alias("due_date"),
            minute_offset.alias("minute"),
        )
        .count()
        .filter(col("due_date").between(day(start_date), day(end_date)))
        .groupBy("program_id", "due_date")
        .agg(
            collect_list(struct("minute", "count")).alias("starts"),
            F.min("minute").alias("earliest"),
        )
    )
    expected_runs = (
        skew_safe_join(
            extract_job_programs(attributes),
            _parse_job_schedules(attributes),
            ["job_name"],
        )
        .withColumn("due_date", explode(sequence(day(start_date), day(end_date))))
        .filter(_is_due(col("due_date")))
    )
    open_minute = col("opens")
    close_minute = col("closes")
    midnight = col("due_date").cast("timestamp_ntz")
    starts_in_window = F.filter(
        "starts",
        lambda start: (start["minute"] >= open_minute)
        & (start["minute"] < close_minute),
    )
    on_time_count = coalesce(
        aggregate(
            starts_in_window["count"], lit(0).cast("long"), lambda acc, x: acc + x
        ),
        lit(0),
    )
    status = when(on_time_count > 0, "on_time").when(
        col("earliest") < _MINUTES_PER_DAY, "outside_window"
    )
    return skew_safe_join(
        expected_runs, start_counts, ["program_id", "due_date"], "left"
    ).select(
        "job_name",
        "program_id",
        "due_date",
        (midnight + make_dt_interval(mins=open_minute)).alias("window_start"),
        (midnight + make_dt_interval(mins=close_minute)).alias("window_end"),
        on_time_count.alias("runs_in_window"),
        status.otherwise("missed").alias("status"),
    )


def _parse_job_schedules(attributes: DataFrame) -> DataFrame:
    """Parse each job's ``calendar``, ``months`` and window bounds (in minutes after midnight)."""

    def min_attribute_value(name: str) -> Column:
        return F.min(
            when(
                col("attr_name") == name, nullif(trim_whitespace("attr_value"), lit(""))
            )
        )

    def parse_minute_of_day(name: str, default: str) -> Column:
        hhmm = when(
            matches(min_attribute_value(name), r"(?:[01]\d|2[0-3])[0-5]\d"),
            min_attribute_value(name),
        ).otherwise(default)
        return substring(hhmm, 1, 2).cast("int") * 60 + substring(hhmm, 3, 2).cast(
            "int"
        )

    def includes_month(month_range: Column, month: Column) -> Column:
        low, high = (
            substring_index(month_range, "-", index).try_cast("double")
            for index in (1, -1)
        )
        return matches(month_range, r"\d+(?:-\d+)?") & month.between(low, high)

    from_minute = parse_minute_of_day("TIMEFROM", "0000")
    until_minute = parse_minute_of_day("TIMEUNTIL", "2359")
    jobs = attributes.groupBy("job_name").agg(
        min_attribute_value("DAYSCAL").alias("calendar"),
        split(coalesce(min_attribute_value("MONTH"), lit("1-12")), ",").alias("months"),
        from_minute.alias("opens"),
        (
            until_minute
            + 1
            + when(until_minute < from_minute, _MINUTES_PER_DAY).otherwise(0)
        ).alias("closes"),
    )
    active_months = F.filter(
        lit(list(range(1, 13))),
        lambda month: exists(
            "months", lambda month_range: includes_month(month_range, month)
        ),
    )
    return jobs.withColumn("months", active_months)


def _is_due(run_date: Column) -> Column:
    calendar = col("calendar")
    return array_contains("months", F.month(run_date)) & (
        when(calendar == "EVERYDAY", True)
        .when(calendar == "BANKDAY", weekday(run_date) < 5)
        .when(calendar == "FIRSTDAY", F.day(run_date) == 1)
        .when(calendar == "LASTDAY", run_date == last_day(run_date))
    )
