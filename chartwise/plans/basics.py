"""Single building blocks of the chart questions, each as a small query.

Every function takes ``(spark, data_dir)`` and shows one operator applied the
way the chart questions use it: scans and sinks, projections and filters,
the join forms, the aggregation forms, sorts and scalar functions.  They read
the chart tables, so their work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import schemas
from chartwise.functions import csvline
from chartwise.operators import joins, ranking
from chartwise.plans import deliveries, exports, quality, questions
from chartwise.session import fresh_path
from chartwise.sources import sinks
from chartwise.sources.csv import scan_text_split
from chartwise.sources.tables import load_tables, read_chart_lines, read_csv_table, read_table


def _charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tables(spark, data_dir).charts


# --- scans and sinks -----------------------------------------------------------


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart table read from Parquet under its real names."""
    return read_table(spark, data_dir, "charts")


def scan_csv_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Chart CSV with quoted fields (inner quotes doubled) read with the chart schema."""
    return read_csv_table(spark, path, schemas.CHARTS)


def sink_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The chart table written as Parquet (``errorifexists`` refuses an existing
    folder) and read back."""
    target = out_dir if out_dir is not None else fresh_path(spark, "sink_parquet")
    return sinks.save_parquet(_charts(spark, data_dir), target, mode=mode)


def sink_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chart table written as CSV with a header (replacing an earlier run) and read back."""
    target = out_dir if out_dir is not None else fresh_path(spark, "sink_csv")
    sinks.write_csv(_charts(spark, data_dir), target, header=True)
    return (
        spark.read.schema(schemas.CHARTS)
        .options(**sinks.CSV_WRITE_OPTIONS)
        .option("header", True)
        .csv(target)
    )


def sink_csv_single(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly No. 1 answer saved as one CSV part file, read back in order."""
    target = out_dir if out_dir is not None else fresh_path(spark, "sink_csv_single")
    answer = questions.monthly_no1_streams(_charts(spark, data_dir))
    kept = sinks.save_answer(answer, target)
    return spark.read.schema(kept.schema).options(**sinks.CSV_WRITE_OPTIONS).csv(target)


# --- projections and filters ---------------------------------------------------


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """viral50 rows projected, reordered and renamed: country, id, title, day."""
    viral = _charts(spark, data_dir).where(F.col("chart") == "viral50")
    return viral.select(
        "country_id", F.col("song_id").alias("id"), F.col("song").alias("title"), F.col("chart_date").alias("day")
    )


def project_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chart columns of rows with a known region, plus the region name."""
    t = load_tables(spark, data_dir)
    c, r = t.charts.alias("c"), t.regions.alias("r")
    return c.join(joins.checked_broadcast(r), F.col("c.country_id") == F.col("r.country_id")).select(
        "c.*", F.col("r.country").alias("region_name")
    )


def filter_string_eq(spark: SparkSession, data_dir: str, chart: str = "viral50") -> DataFrame:
    """Rows of one chart, by exact string match."""
    return _charts(spark, data_dir).where(F.col("chart") == chart)


def filter_position_eq(spark: SparkSession, data_dir: str, position: int = 1) -> DataFrame:
    """Rows at one chart position."""
    return _charts(spark, data_dir).where(F.col("chart_pos") == position)


def filter_conjunction(spark: SparkSession, data_dir: str, position: int = 1, move: str = "SAME_POSITION") -> DataFrame:
    """Rows at one position that also carry one move label."""
    return _charts(spark, data_dir).where((F.col("chart_pos") == position) & (F.col("move") == move))


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart and year, how many distinct songs reached No. 1, counted over a
    derived table of (chart, year, song) triples."""
    no1 = (
        _charts(spark, data_dir).where(F.col("chart_pos") == 1)
        .select("chart", F.year("chart_date").alias("year"), "song_id")
        .distinct()
        .alias("d")
    )
    return no1.groupBy("chart", "year").agg(F.count(F.lit(1)).alias("no1_songs"))


# --- joins -----------------------------------------------------------------------


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows with the artist name attached by id (missing artists drop)."""
    t = load_tables(spark, data_dir)
    return t.song_artists.join(t.artists, "artist_id", "inner").select("song_id", "artist_id", "artist")


def join_composite_key(spark: SparkSession, data_dir: str, chart: str = "viral50") -> DataFrame:
    """Per-country song counts joined to the per-country maxima on (country, count)."""
    rows = _charts(spark, data_dir).where(F.col("chart") == chart)
    counts = rows.groupBy("country_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
    maxima = counts.groupBy("country_id").agg(F.max("n").alias("n"))
    return counts.join(maxima, ["country_id", "n"], "inner").select("country_id", "song_id", "n")


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted song fanned out to its existing artists, one row per bridge row."""
    t = load_tables(spark, data_dir)
    songs = t.charts.select("song_id").distinct()
    return songs.join(t.song_artists, "song_id").join(t.artists, "artist_id").select("song_id", "artist_id", "artist")


def join_filtered_dimension(spark: SparkSession, data_dir: str, country: str = "Greece") -> DataFrame:
    """Chart rows of the regions named ``country`` (a semi-join on the filtered dimension)."""
    t = load_tables(spark, data_dir)
    return joins.restrict_to(t.charts, t.regions.where(F.col("country") == country), "country_id")


def join_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region enrichment written as a comma join with the condition in WHERE."""
    t = load_tables(spark, data_dir)
    return spark.sql(
        "SELECT c.*, r.country AS region_name FROM {c} AS c, {r} AS r WHERE c.country_id = r.country_id",
        c=t.charts,
        r=t.regions,
    )


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region enrichment with the regions table broadcast after a size check."""
    t = load_tables(spark, data_dir)
    return exports.enrich_with_region(t.charts, t.regions, strategy="broadcast")


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region enrichment as a sort-merge join."""
    t = load_tables(spark, data_dir)
    return exports.enrich_with_region(t.charts, t.regions, strategy="sort_merge")


# --- aggregations ----------------------------------------------------------------


def agg_global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams summed over the whole chart table (one row)."""
    return _charts(spark, data_dir).agg(F.sum("num_streams").alias("total_streams"))


def agg_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """top200 streams per year and month."""
    rows = _charts(spark, data_dir).where(F.col("chart") == "top200")
    return rows.groupBy(F.year("chart_date").alias("year"), F.month("chart_date").alias("month")).agg(
        F.sum("num_streams").alias("streams")
    )


def agg_grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """viral50 rows per country and song."""
    rows = _charts(spark, data_dir).where(F.col("chart") == "viral50")
    return rows.groupBy("country_id", "song_id").agg(F.count(F.lit(1)).alias("n"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: No. 1 top200 streams and the number of distinct days with such rows."""
    rows = _charts(spark, data_dir).where((F.col("chart") == "top200") & (F.col("chart_pos") == 1))
    return rows.groupBy(F.year("chart_date").alias("year"), F.month("chart_date").alias("month")).agg(
        F.sum("num_streams").alias("streams"), F.count_distinct("chart_date").alias("days")
    )


def agg_max_of_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart, the largest number of No. 1 rows of any title."""
    rows = _charts(spark, data_dir).where((F.col("chart_pos") == 1) & F.col("song").isNotNull())
    counts = rows.groupBy("chart", "song").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("chart").agg(F.max("n").alias("best"))


def agg_mean_of_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the mean over days of the day's No. 1 top200 streams
    (days whose streams are all missing are left out of the mean)."""
    rows = _charts(spark, data_dir).where((F.col("chart") == "top200") & (F.col("chart_pos") == 1))
    daily = rows.groupBy("chart_date").agg(F.sum("num_streams").alias("day_streams"))
    return daily.groupBy(F.year("chart_date").alias("year"), F.month("chart_date").alias("month")).agg(
        (F.sum("day_streams").cast("double") / F.count("day_streams")).alias("mean_daily_streams")
    )


def agg_fixed_divisor(spark: SparkSession, data_dir: str, n_countries: int = questions.N_COUNTRIES) -> DataFrame:
    """Per chart and title, No. 1 rows divided by the fixed number of countries."""
    rows = _charts(spark, data_dir).where((F.col("chart_pos") == 1) & F.col("song").isNotNull())
    return rows.groupBy("chart", "song").agg(
        (F.count(F.lit(1)).cast("double") / F.lit(float(n_countries))).alias("per_country")
    )


def agg_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year of the chart day (a computed grouping key) and chart."""
    return _charts(spark, data_dir).groupBy(F.year("chart_date").alias("year"), "chart").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart and year, the song ids with the most No. 1 rows, ties kept."""
    rows = _charts(spark, data_dir).where(F.col("chart_pos") == 1)
    counts = rows.groupBy("chart", F.year("chart_date").alias("year"), "song_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return ranking.top_per_group(counts, ["chart", "year"], "n")


# --- sorts -------------------------------------------------------------------------


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """top200 streams per year and month, sorted by year and month."""
    return agg_grouped_sum(spark, data_dir).orderBy("year", "month")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """No. 1 rows per chart and title, sorted by chart and count descending, then title."""
    rows = _charts(spark, data_dir).where(F.col("chart_pos") == 1)
    counts = rows.groupBy("chart", "song").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("chart").desc(), F.col("n").desc(), F.col("song").asc_nulls_first())


# --- scalar functions --------------------------------------------------------------


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart day with its year, month and day of month."""
    days = _charts(spark, data_dir).select("chart_date").distinct()
    return days.select(
        "chart_date",
        F.year("chart_date").alias("year"),
        F.month("chart_date").alias("month"),
        F.dayofmonth("chart_date").alias("day"),
    )


def string_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date field of each delivered line cut into year and month text at fixed offsets."""
    fields = scan_text_split(read_chart_lines(spark, data_dir))
    return fields.select(
        F.col("c4").alias("date_text"),
        F.substring("c4", 1, 4).alias("year_text"),
        F.substring("c4", 6, 2).alias("month_text"),
    )


def cast_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of each delivered line as an integer (NULL unless it is one)."""
    fields = scan_text_split(read_chart_lines(spark, data_dir))
    return fields.select(
        F.col("c1").alias("text"), csvline.strict_integer(F.col("c1"), "bigint").alias("song_id")
    )


def cast_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and artist id, streams per country as DECIMAL(14,6), rounded half up."""
    t = load_tables(spark, data_dir)
    totals = questions.yearly_artist_totals(t.charts, t.song_artists).where(F.col("total").isNotNull())
    return totals.select(
        "year", "artist_id",
        questions.average_decimal(F.col("total"), questions.N_COUNTRIES, 14, 6).alias("average_streams"),
    )


def divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and chart, streams per row as a double (NULL without streams)."""
    rows = _charts(spark, data_dir)
    return rows.groupBy("country_id", "chart").agg(
        F.try_divide(F.sum("num_streams").cast("double"), F.count(F.lit(1))).alias("streams_per_row")
    )


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no1_holders rows of every region as unquoted comma-joined text."""
    t = load_tables(spark, data_dir)
    answer = questions.no1_holders(t.charts, t.regions, t.song_artists, t.artists, country=None)
    return deliveries.text_lines(answer, ["country", "chart", "year", "artist", "max_days"])


# --- forms of the chart questions ----------------------------------------------------


def join_on_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart maxima joined back on the count alone (the literal No. 1 title question)."""
    return questions.top_song_at_no1(_charts(spark, data_dir), ties="value_match")


def agg_argmax_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one best title per chart, ties to the smallest title."""
    return questions.top_song_at_no1(_charts(spark, data_dir), ties="one")


def agg_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per song id taken from any of its rows, with its row count."""
    return quality.song_title_any(_charts(spark, data_dir))
