"""Runnable jobs: load the tables from a folder, answer, save, return.

Every function here takes ``(spark, data_dir)`` plus optional parameters and
returns the answer as a DataFrame.  The six chart questions also take
``fmt="csv"`` to read headerless CSV tables (``<table>.csv``) instead, with
``escape`` as the character before an inner quote (a quote or a backslash).  ``data_dir`` holds one Parquet file or
folder per table (``charts.parquet``, ``regions.parquet``, ...).  Answers are
saved under ``out_dir``, by default ``<spark.checkpoint.dir>/chartwise-results/<job>``.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import schemas
from chartwise.operators import joins
from chartwise.operators.communities import modularity_communities
from chartwise.operators.graph import connected_components
from chartwise.operators.influence import shared_weights, weighted_pagerank
from chartwise.plans import analytics, approximate, by_song, careers, deliveries, distinct_songs, exports, level_shifts, prediction, quality, questions, reports, together
from chartwise.plans import similar_careers as career_search
from chartwise.session import fresh_path, result_path
from chartwise.sources import sinks
from chartwise.sources import csv as csv_sources
from chartwise.sources.tables import load_tables, read_chart_lines, rename_positional


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir if out_dir is not None else result_path(spark, name)


# --- the six chart questions -------------------------------------------------


def song_total_streams(spark: SparkSession, data_dir: str, song: str = "Shape of You", chart: str = "top200", out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Total streams of one title on one chart; saved as one CSV file."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.song_total_streams(t.charts, song=song, chart=chart)
    return sinks.save_answer(answer, _out(spark, "song_total_streams", out_dir))


def top_song_at_no1(spark: SparkSession, data_dir: str, position: int = 1, n_countries: int = questions.N_COUNTRIES, out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Per chart, the titles with the most No. 1 entries (ties kept); saved as CSV."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.top_song_at_no1(t.charts, position=position, n_countries=n_countries)
    return sinks.save_answer(answer, _out(spark, "top_song_at_no1", out_dir))


def top_song_at_no1_single(spark: SparkSession, data_dir: str, position: int = 1, n_countries: int = questions.N_COUNTRIES) -> DataFrame:
    """Per chart, exactly one title with the most No. 1 entries."""
    t = load_tables(spark, data_dir)
    return questions.top_song_at_no1(t.charts, position=position, n_countries=n_countries, ties="one")


def top_song_at_no1_value_match(spark: SparkSession, data_dir: str, position: int = 1, n_countries: int = questions.N_COUNTRIES) -> DataFrame:
    """Titles whose No. 1 count equals any chart's maximum, under that chart."""
    t = load_tables(spark, data_dir)
    return questions.top_song_at_no1(t.charts, position=position, n_countries=n_countries, ties="value_match")


def monthly_no1_streams(spark: SparkSession, data_dir: str, chart: str = "top200", position: int = 1, out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Per month, mean daily streams of No. 1 entries; saved as CSV."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.monthly_no1_streams(t.charts, chart=chart, position=position)
    return sinks.save_answer(answer, _out(spark, "monthly_no1_streams", out_dir))


def most_charted_songs(spark: SparkSession, data_dir: str, chart: str = "viral50", out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Per country, the songs with the most viral50 rows; saved as CSV."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.most_charted_songs(t.charts, t.regions, chart=chart)
    return sinks.save_answer(answer, _out(spark, "most_charted_songs", out_dir))


def most_charted_songs_by_title(spark: SparkSession, data_dir: str, chart: str = "viral50") -> DataFrame:
    """Like most_charted_songs, with a song being an (id, exact title) pair."""
    t = load_tables(spark, data_dir)
    return questions.most_charted_songs(t.charts, t.regions, chart=chart, song_key="id_title")


def top_artist_per_year(spark: SparkSession, data_dir: str, chart: str = "top200", n_countries: int = questions.N_COUNTRIES, precision: tuple[int, int] = (14, 6), out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Per year, the artists with the most streams per country; saved as CSV."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.top_artist_per_year(t.charts, t.song_artists, t.artists, chart=chart, n_countries=n_countries, precision=precision)
    return sinks.save_answer(answer, _out(spark, "top_artist_per_year", out_dir))


def top_artist_per_year_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like top_artist_per_year, merging artists who share an exact name."""
    t = load_tables(spark, data_dir)
    return questions.top_artist_per_year(t.charts, t.song_artists, t.artists, artist_key="name")


def top_artist_per_year_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like top_artist_per_year, with exactly one artist per year."""
    t = load_tables(spark, data_dir)
    return questions.top_artist_per_year(t.charts, t.song_artists, t.artists, ties="one")


def top_artist_per_year_value_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist totals equal to any year's maximum, reported under that year."""
    t = load_tables(spark, data_dir)
    return questions.top_artist_per_year(t.charts, t.song_artists, t.artists, ties="value_match")


def no1_holders(spark: SparkSession, data_dir: str, country: str = "Greece", position: int = 1, move: str = "SAME_POSITION", out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """In one country, the artists of the songs longest at No. 1 per chart and year."""
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    answer = questions.no1_holders(t.charts, t.regions, t.song_artists, t.artists, country=country, position=position, move=move)
    return sinks.save_answer(answer, _out(spark, "no1_holders", out_dir))


def no1_holders_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no1_holders answer for every region at once."""
    t = load_tables(spark, data_dir)
    return questions.no1_holders(t.charts, t.regions, t.song_artists, t.artists, country=None)


# --- analytics ---------------------------------------------------------------


def song_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song and chart, its whole chart career."""
    return analytics.song_lifetime(load_tables(spark, data_dir).charts)


def top_k_songs_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country and chart, the k songs with the most rows."""
    t = load_tables(spark, data_dir)
    return analytics.top_k_songs_per_country(t.charts, t.regions, k=k)


def top_k_artists_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per year, the k artists with the most top200 streams."""
    t = load_tables(spark, data_dir)
    return analytics.top_k_artists_per_year(t.charts, t.song_artists, t.artists, k=k)


def monthly_no1_streams_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly No. 1 daily-stream mean, per country."""
    t = load_tables(spark, data_dir)
    return analytics.monthly_no1_streams_per_country(t.charts, t.regions)


def country_top_song_by_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, the songs with the most top200 streams."""
    t = load_tables(spark, data_dir)
    return analytics.country_top_song_by_streams(t.charts, t.regions)


def artist_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, each artist's share of top200 streams."""
    t = load_tables(spark, data_dir)
    return analytics.artist_stream_share(t.charts, t.song_artists, t.regions)


def rolling_7day_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, country and day, the streams of that day and the six before."""
    return analytics.rolling_7day_streams(load_tables(spark, data_dir).charts)


def country_chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and pair of countries, shared top200 songs and Jaccard index."""
    t = load_tables(spark, data_dir)
    return analytics.country_chart_overlap(t.charts, t.regions)


def new_entries_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new and returning entries per country and chart."""
    return analytics.new_entries_per_week(load_tables(spark, data_dir).charts)


def song_peak_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, country and chart: peak position and the weeks it was reached."""
    return analytics.song_peak_weeks(load_tables(spark, data_dir).charts)


def country_chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, chart and week: songs listed and the share new since the week before."""
    return analytics.country_chart_turnover(load_tables(spark, data_dir).charts)


def artist_first_no1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, country and chart, the first day one of the artist's songs reached No. 1."""
    t = load_tables(spark, data_dir)
    return analytics.artist_first_no1(t.charts, t.song_artists, t.artists)


def artist_no1_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and chart, how long after the first No. 1 each further country followed."""
    t = load_tables(spark, data_dir)
    return analytics.artist_no1_spread(t.charts, t.regions, t.song_artists, t.artists)


def country_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of countries, which one lists their shared songs first."""
    t = load_tables(spark, data_dir)
    return analytics.country_lead_lag(t.charts, t.regions)


def song_stream_spikes(spark: SparkSession, data_dir: str, window: int = 7, factor: float = 3) -> DataFrame:
    """Days on which a song's streams in a country jump far above their usual level."""
    return analytics.song_stream_spikes(load_tables(spark, data_dir).charts, window=window, factor=factor)


def same_song_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids that are one song listed under several ids."""
    t = load_tables(spark, data_dir)
    return quality.same_song_groups(t.charts, t.song_artists)


def missing_chart_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a country's list, and how many of them delivered files could fill."""
    return deliveries.missing_chart_lists(load_tables(spark, data_dir).charts, read_chart_lines(spark, data_dir))


def song_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and chart, the share of songs still listed after a number of days."""
    return careers.song_survival(load_tables(spark, data_dir).charts)


def overlapping_runs(spark: SparkSession, data_dir: str, max_gap: int = 7) -> DataFrame:
    """Songs of one artist that are listed at the same time in one country."""
    t = load_tables(spark, data_dir)
    return careers.overlapping_runs(t.charts, t.song_artists, max_gap=max_gap)


def similar_careers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` songs whose top200 careers looked most like each song's, week by week."""
    return career_search.similar_careers(load_tables(spark, data_dir).charts, k=k)


def songs_listed_together(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of songs that are in at least ``min_share`` of a chart's top tens together."""
    return together.songs_listed_together(load_tables(spark, data_dir).charts, min_share=min_share)


def stream_level_shifts(spark: SparkSession, data_dir: str, min_days: int = 7, penalty: float = 2) -> DataFrame:
    """Stretches of days between which a country's daily top200 streams change their level."""
    return level_shifts.stream_level_shifts(load_tables(spark, data_dir).charts, min_days=min_days, penalty=penalty)


def daily_country_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top200 streams per day and country with the Global share."""
    return analytics.daily_country_streams(load_tables(spark, data_dir).charts)


def no1_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, chart and year, the songs with the longest No. 1 run."""
    t = load_tables(spark, data_dir)
    return analytics.no1_longest_streak(t.charts, t.regions)


def song_days_at_no1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, country and chart, the distinct days at No. 1."""
    return analytics.song_days_at_no1(load_tables(spark, data_dir).charts)


def yearly_artist_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist id's top200 streams per year."""
    t = load_tables(spark, data_dir)
    return analytics.yearly_artist_streams(t.charts, t.song_artists)


def song_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted song with its smallest title and credited artists."""
    t = load_tables(spark, data_dir)
    return analytics.song_artist_credits(t.charts, t.song_artists, t.artists)


def no1_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a different song took No. 1, per country and chart."""
    return analytics.no1_changes(load_tables(spark, data_dir).charts)


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names carried by more than one artist id."""
    return analytics.artist_namesakes(load_tables(spark, data_dir).artists)


def chart_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and stream totals by year, chart and country, with subtotals."""
    return analytics.chart_yearly_summary(load_tables(spark, data_dir).charts)


def artist_chart_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, chart and year: days, countries and best position."""
    t = load_tables(spark, data_dir)
    return analytics.artist_chart_presence(t.charts, t.song_artists, t.artists)


# --- data quality ------------------------------------------------------------


def chart_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily list: rows, distinct, missing, doubled and out-of-range positions."""
    return quality.chart_list_quality(load_tables(spark, data_dir).charts)


def unknown_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows whose country has no region."""
    t = load_tables(spark, data_dir)
    return quality.unknown_region_rows(t.charts, t.regions)


def dangling_bridge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows to missing artists, and charting songs with no artist."""
    t = load_tables(spark, data_dir)
    return quality.dangling_bridge_rows(t.charts, t.song_artists, t.artists)


def song_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with several titles and titles shared by several songs."""
    return quality.song_title_variants(load_tables(spark, data_dir).charts)


def song_title_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per song id, taken from any of its rows."""
    return quality.song_title_any(load_tables(spark, data_dir).charts)


def move_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move labels against the actual change of position."""
    return quality.move_label_check(load_tables(spark, data_dir).charts)


def dedupe_charts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Charts without exact repeated rows; saved as Parquet and read back."""
    deduped = quality.dedupe_charts(load_tables(spark, data_dir).charts)
    return sinks.save_parquet(deduped, _out(spark, "dedupe_charts", out_dir))


# --- raw deliveries ----------------------------------------------------------


def csv_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the delivered CSV lines into a typed chart table.

    Writes Parquet to ``out_dir`` (a new folder by default) and refuses to
    write over an existing one; returns the written table.
    """
    rows = deliveries.csv_to_charts(read_chart_lines(spark, data_dir))
    target = out_dir if out_dir is not None else fresh_path(spark, "csv_to_parquet")
    return sinks.save_parquet(rows, target, mode="errorifexists")


def csv_files_to_parquet(spark: SparkSession, src_dir: str, dst_dir: str) -> None:
    """Convert headerless CSV files ``<src_dir>/<table>.csv`` of all four chart
    tables to ``<dst_dir>/<table>.parquet`` with their schemas.

    Uses the same line parser as the deliveries (both quote escapes, strict
    integers and dates); refuses to overwrite existing targets.
    """
    for name, schema in schemas.TABLES.items():
        lines = spark.read.text(f"{src_dir.rstrip('/')}/{name}.csv").withColumnRenamed("value", "line")
        typed = csv_sources.parse_csv_lines(lines, schema)
        sinks.write_parquet(typed, f"{dst_dir.rstrip('/')}/{name}.parquet", mode="errorifexists")


def tables_to_csv(spark: SparkSession, data_dir: str, dst_dir: str, escape: str = '"') -> None:
    """Write the four chart tables as headerless CSV (``<dst_dir>/<table>.csv``)
    with ``escape`` before inner quotes."""
    t = load_tables(spark, data_dir)
    for name, df in (
        ("charts", t.charts), ("regions", t.regions),
        ("artists", t.artists), ("chart_artist_mapping", t.song_artists),
    ):
        sinks.write_csv(df, f"{dst_dir.rstrip('/')}/{name}.csv", escape=escape)


def validate_chart_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivered line; append valid ones to a chart table, keep the rest apart.

    Under ``out_dir`` (a new folder by default): ``charts`` receives the valid
    lines typed as chart rows, ``quarantine`` the invalid lines with their
    reason, ``file_counts`` valid and quarantined lines per file.  Each run
    appends the deliveries that ``file_counts`` does not list yet, as one
    ``ingest_batch=<n>`` partition of each table.  ``file_counts`` is written
    last, so a rerun after a stop replaces what the stopped run left.  Returns
    the invalid lines of all deliveries read.
    """
    lines = read_chart_lines(spark, data_dir)
    base = out_dir if out_dir is not None else fresh_path(spark, "validate_chart_lines")
    classified = sinks.materialize(deliveries.classify_lines(lines))
    known = sinks.materialize(sinks.read_if_there(spark, f"{base}/file_counts", "file_name string, received_at timestamp, ingest_batch long"))
    batch = F.lit((known.agg(F.max("ingest_batch")).first()[0] or 0) + 1).alias("ingest_batch")
    new = joins.match_keys(classified, known, ["file_name", "received_at"], "left_anti")
    valid = deliveries.valid_rows(new).select(*schemas.CHARTS_COLUMNS)
    for df, table in ((valid, "charts"), (deliveries.quarantine_rows(new), "quarantine"), (deliveries.file_counts(new), "file_counts")):
        sinks.write_partitions(df.select("*", batch), f"{base}/{table}", ["ingest_batch"])
    return deliveries.quarantine_rows(classified)


def latest_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per delivered file name: arrivals, latest arrival, line count."""
    return deliveries.latest_file_deliveries(read_chart_lines(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per chart and whole days of delay."""
    return deliveries.delivery_lateness(read_chart_lines(spark, data_dir))


def merge_chart_deliveries(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Upsert the delivered lists of ``<data_dir>/chart_lines`` into the chart
    table at ``table_path`` (written by :func:`chartwise.plans.exports.write_chart_table`);
    returns the merged table."""
    return exports.merge_into_chart_table(spark, table_path, read_chart_lines(spark, data_dir))


def scan_text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines split at every comma into c1..c8, quotes ignored."""
    return csv_sources.scan_text_split(read_chart_lines(spark, data_dir))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headerless chart CSV at ``path`` with types guessed from the data."""
    return csv_sources.scan_csv_inferred(spark, path)


def load_positional_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Chart Parquet stored with columns ``_c0`` .. ``_c7``, under the real names."""
    return rename_positional(spark.read.parquet(path), schemas.CHARTS)


def sink_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the no1_holders answer as comma-joined text lines in one new file."""
    t = load_tables(spark, data_dir)
    answer = questions.no1_holders(t.charts, t.regions, t.song_artists, t.artists)
    lines = sinks.materialize(deliveries.text_lines(answer, ["chart", "year", "artist", "max_days"]))
    target = out_dir if out_dir is not None else fresh_path(spark, "sink_text")
    sinks.write_text_lines(lines, target)
    return lines


# --- enrichment and exports --------------------------------------------------


def enrich_with_region(spark: SparkSession, data_dir: str, strategy: str = "auto", out_dir: str | None = None) -> DataFrame:
    """Chart rows of known countries with their region name; saved as Parquet."""
    t = load_tables(spark, data_dir)
    joined = exports.enrich_with_region(t.charts, t.regions, strategy=strategy)
    return sinks.save_parquet(joined, _out(spark, "enrich_with_region", out_dir))


def enrich_with_artists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chart rows with each existing artist of their song; saved as Parquet."""
    t = load_tables(spark, data_dir)
    joined = exports.enrich_with_artists(t.charts, t.song_artists, t.artists)
    return sinks.save_parquet(joined, _out(spark, "enrich_with_artists", out_dir))


def compare_join_strategies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Time the region enrichment with automatic broadcast on and off.

    Returns the two-row report, also saved as CSV with a header.
    """
    t = load_tables(spark, data_dir)
    base = _out(spark, "compare_join_strategies", out_dir)
    runs = exports.compare_join_strategies(spark, t.charts, t.regions, base)
    report = exports.join_report(spark, runs)
    sinks.write_single_csv(report, f"{base}/report", header=True)
    return report


def partitioned_charts_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Charts saved as Parquet in folders per chart and year, read back."""
    charts = load_tables(spark, data_dir).charts
    return exports.partitioned_export(charts, _out(spark, "partitioned_charts_export", out_dir))


def charts_by_song(spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Store charts and the song-to-artist bridge by song, as tables ``charts_by_song`` and ``song_artists_by_song``."""
    t = load_tables(spark, data_dir)
    out = _out(spark, "charts_by_song", out_dir)
    by_song.store_by_song(t.song_artists, "song_artists_by_song", f"{out}/song_artists", buckets)
    return by_song.store_by_song(t.charts, "charts_by_song", f"{out}/charts", buckets)


def chart_report_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet", escape: str = '"') -> DataFrame:
    """Run the six chart questions over one load of the tables and save each answer.

    Each answer is written as one CSV file in its own folder under ``out_dir``
    (replacing earlier runs, so a rerun rewrites all of them).  ``fmt`` reads
    the tables from Parquet or from CSV.  Returns one row per question with
    the number of saved rows.
    """
    t = load_tables(spark, data_dir, fmt=fmt, escape=escape)
    base = _out(spark, "chart_report_batch", out_dir)
    counts = []
    for name, answer in reports.report_answers(t).items():
        saved = sinks.save_answer(answer, f"{base}/{name}")
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "question string, n_rows bigint")


def refresh_chart_report(spark: SparkSession, data_dir: str, table_path: str, out_dir: str | None = None) -> DataFrame:
    """Daily run: merge the delivered lists into the chart table at ``table_path``,
    answer the six questions again and report how much each answer changed.

    Under ``out_dir``, each new answer is saved as one CSV file in its own folder
    and the invalid lines with their reason as ``quarantine``; both replace those
    of an earlier run.  After a stop, a rerun ends with the same table and
    answers; it reports the changes since the table as the rerun found it.
    """
    base = _out(spark, "refresh_chart_report", out_dir)
    exports.finish_merges(spark, table_path)
    t = replace(load_tables(spark, data_dir), charts=exports.read_chart_table(spark, table_path))
    before = {name: sinks.materialize(answer) for name, answer in reports.report_answers(t).items()}
    lines = read_chart_lines(spark, data_dir)
    sinks.write_parquet(deliveries.quarantine_rows(deliveries.classify_lines(lines)), f"{base}/quarantine")
    merged = replace(t, charts=exports.merge_into_chart_table(spark, table_path, lines))
    changes = []
    for name, answer in reports.report_answers(merged).items():
        saved = sinks.save_answer(answer, f"{base}/{name}")
        changes.append((name, *reports.answer_changes(before[name], saved).first()))
    return spark.createDataFrame(changes, "question string, rows_before bigint, rows_after bigint, added bigint, removed bigint")


#: Storage formats of the tables: how to read them and the character before an inner quote.
STORAGE_FORMATS = {"csv_doubled": ("csv", '"'), "csv_backslash": ("csv", "\\"), "parquet": ("parquet", '"')}


def compare_storage_formats(spark: SparkSession, copies_dir: str, out_dir: str | None = None) -> DataFrame:
    """Time the six questions over copies of the tables in each storage format.

    ``copies_dir`` has one folder per format of ``STORAGE_FORMATS``.  A time covers
    loading the copy, answering and saving the answer, which replaces that of an
    earlier run.  The first question is asked once untimed, so that no format
    pays for a cold start.
    """
    base = _out(spark, "compare_storage_formats", out_dir)
    asked = (song_total_streams, top_song_at_no1, monthly_no1_streams, most_charted_songs, top_artist_per_year, no1_holders)
    runs = [(question, name) for question in asked for name in STORAGE_FORMATS]
    report = []
    for question, name in [runs[0], *runs]:
        fmt, escape = STORAGE_FORMATS[name]
        start = time.perf_counter()
        answer = question(spark, f"{copies_dir}/{name}", out_dir=f"{base}/{name}/{question.__name__}", fmt=fmt, escape=escape)
        seconds = time.perf_counter() - start
        report.append((question.__name__, name, answer.count(), seconds))
    return spark.createDataFrame(report[1:], "question string, format string, n_rows bigint, execution_time double")


def limit_preview(spark: SparkSession, data_dir: str, n: int = 30, out_dir: str | None = None) -> DataFrame:
    """The first ``n`` rows of most_charted_songs; the full answer is saved."""
    t = load_tables(spark, data_dir)
    answer = questions.most_charted_songs(t.charts, t.regions)
    saved = sinks.save_answer(answer, _out(spark, "limit_preview", out_dir))
    return saved.orderBy(*questions.MOST_CHARTED_ORDER).limit(n)


DEFAULT_VIEW_SQL = """
SELECT c.chart, r.country, COUNT(*) AS n_rows, SUM(c.num_streams) AS streams
FROM charts c JOIN regions r ON r.country_id = c.country_id
GROUP BY c.chart, r.country
"""


def sql_over_views(spark: SparkSession, data_dir: str, query: str = DEFAULT_VIEW_SQL, args: dict | None = None) -> DataFrame:
    """Register the chart tables as temporary views and run ``query`` over them.

    Views: ``charts``, ``regions``, ``artists`` and ``chart_artist_mapping``.
    ``args`` binds named parameters (``:name``) in the query.
    """
    t = load_tables(spark, data_dir)
    t.charts.createOrReplaceTempView("charts")
    t.regions.createOrReplaceTempView("regions")
    t.artists.createOrReplaceTempView("artists")
    t.song_artists.createOrReplaceTempView("chart_artist_mapping")
    return spark.sql(query, args=args)


# --- approximate answers, samples, graphs, models ----------------------------


def approx_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs per country, chart and year."""
    return approximate.approx_distinct_songs(load_tables(spark, data_dir).charts)


def distinct_songs_any_period(spark: SparkSession, data_dir: str, months: int = 12, out_dir: str | None = None) -> DataFrame:
    """Different songs of each country's last ``months`` months, from stored daily summaries."""
    path = f"{out_dir}/summaries" if out_dir is not None else fresh_path(spark, "distinct_songs_any_period")
    distinct_songs.add_days(load_tables(spark, data_dir).charts, path)
    return distinct_songs.distinct_songs_by_month(distinct_songs.stored_summaries(spark, path), months)


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of streams per country, year and band."""
    return approximate.approx_stream_quantiles(load_tables(spark, data_dir).charts)


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the songs with at least one percent of all top200 streams."""
    return approximate.heavy_hitter_songs(load_tables(spark, data_dir).charts)


def sample_chart_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of chart rows."""
    return approximate.sample_rows(load_tables(spark, data_dir).charts, fraction=fraction, seed=seed)


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing artists grouped into components connected by shared songs."""
    t = load_tables(spark, data_dir)
    links = t.song_artists.join(t.artists.select("artist_id"), "artist_id", "left_semi")
    return connected_components(links, node="artist_id", via="song_id")


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing artists by how central they are in the network of shared songs."""
    t = load_tables(spark, data_dir)
    links = joins.existing_artist_links(t.song_artists, t.artists)
    ranks = weighted_pagerank(links.select("artist_id"), shared_weights(links))
    return ranks.withColumnRenamed("node", "artist_id")


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing artists in close circles that often share songs."""
    t = load_tables(spark, data_dir)
    links = joins.existing_artist_links(t.song_artists, t.artists)
    found = modularity_communities(links.select("artist_id"), shared_weights(links))
    return found.withColumnRenamed("node", "artist_id")


def forecast_country_streams(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Each country's daily top200 streams for the next ``horizon`` days, and for the last ones as a check."""
    return prediction.forecast_country_streams(load_tables(spark, data_dir).charts, horizon)


def chart_entry_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out quality of the entry model: rows, positives, base rate, area under ROC."""
    examples = sinks.materialize(prediction.entry_examples(load_tables(spark, data_dir).charts))
    model = prediction.fit_entry_model(examples)
    return prediction.model_report(spark, examples, model)


def country_similarity_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per year and country, the k most similar countries by shared top200 songs."""
    t = load_tables(spark, data_dir)
    return analytics.country_similarity_top_k(t.charts, t.regions, k=k)


def chart_entry_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry probabilities into top200 for the newest day's viral50 songs."""
    scores, _ = prediction.chart_entry_prediction(load_tables(spark, data_dir).charts)
    return scores
