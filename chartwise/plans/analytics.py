"""Chart analytics beyond the six questions: careers, rankings, trends.

All jobs are group-bys, rank windows and equi-joins on chart keys.  Facts are
aggregated to the grain of the answer before any join; windows partition by
keys whose groups are bounded by calendar days or by the region table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators import joins, ranking, runs
from chartwise.plans.questions import N_COUNTRIES, yearly_song_streams
from chartwise.sources.sinks import materialize


def year_of_chart_date():
    """The calendar year of ``chart_date``, named ``year``."""
    return F.year("chart_date").alias("year")



def song_lifetime(charts: DataFrame) -> DataFrame:
    """Per song and chart: first and last day, days, countries, best position,
    days at that best position and total streams.

    One scan, one shuffle and no join: rows are dealt by song and chart, and every
    later step works on those keys.  Windows mark the first row of each country and
    the best row of each day, so the last aggregation counts marks, and no task has
    to hold sets of days or countries.
    """
    song = ["song_id", "chart"]
    new_country = F.row_number().over(Window.partitionBy(*song, "country_id").orderBy("chart_date")) == 1
    best_of_day = F.row_number().over(Window.partitionBy(*song, "chart_date").orderBy(F.asc_nulls_last("chart_pos"))) == 1
    marked = (
        charts.select(*song, "chart_date", "country_id", "chart_pos", "num_streams")
        .repartition(*song)
        .withColumn("_new_country", new_country)
        .withColumn("_best_of_day", best_of_day)
        .withColumn("_song_best", F.min("chart_pos").over(Window.partitionBy(*song)))
    )
    return marked.groupBy(*song).agg(
        F.min("chart_date").alias("first_day"),
        F.max("chart_date").alias("last_day"),
        F.count_if("_best_of_day").alias("days"),
        F.count_if("_new_country").alias("countries"),
        F.min("chart_pos").alias("best_pos"),
        F.count_if(F.col("_best_of_day") & (F.col("chart_pos") == F.col("_song_best"))).alias("days_at_best"),
        F.sum("num_streams").alias("total_streams"),
    )


def top_k_songs_per_country(charts: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """Per country and chart, the ``k`` songs with the most rows (ties by smaller id).

    Rows are dealt by song before they are counted, so no task holds all the songs of a large file part.
    """
    keys = ["country_id", "chart", "song_id"]
    rows = joins.restrict_to(charts.select(*keys), regions, "country_id").repartition(*keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("appearances"))
    top = ranking.top_k_per_group(
        counts, ["country_id", "chart"], [F.col("appearances").desc(), F.col("song_id").asc()], k
    )
    named = joins.lookup(top, regions.select("country_id", "country"), "country_id")
    return named.select("country", "chart", F.col("rank").cast("int"), "song_id", "appearances")


def yearly_artist_streams(charts: DataFrame, song_artists: DataFrame, n_countries: int = N_COUNTRIES) -> DataFrame:
    """Every artist id's top200 streams per year, full credit per bridge row."""
    per_song = yearly_song_streams(charts, "top200")
    credited = joins.fan_out_to_artists(per_song, song_artists)
    return credited.groupBy("year", "artist_id").agg(
        F.sum("streams").alias("total_streams"), F.sum("entries").alias("entries")
    ).withColumn("average_streams", F.col("total_streams").cast("double") / F.lit(float(n_countries)))


def top_k_artists_per_year(charts: DataFrame, song_artists: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` existing artists with the most top200 streams (ties by smaller id)."""
    links = joins.existing_artist_links(song_artists, artists)
    totals = (
        joins.fan_out_to_artists(yearly_song_streams(charts, "top200"), links)
        .groupBy("year", "artist_id")
        .agg(F.sum("streams").alias("total_streams"))
        .where(F.col("total_streams").isNotNull())
    )
    top = ranking.top_k_per_group(
        totals, ["year"], [F.col("total_streams").desc(), F.col("artist_id").asc()], k
    )
    return top.join(artists, "artist_id", "inner").select(
        "year", F.col("rank").cast("int"), "artist_id", "artist", "total_streams"
    )


def monthly_no1_streams_per_country(charts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per country and month: No. 1 top200 streams divided by the days with such rows."""
    rows = joins.restrict_to(
        charts.where((F.col("chart") == "top200") & (F.col("chart_pos") == 1)), regions, "country_id"
    )
    daily = rows.groupBy(
        "country_id", year_of_chart_date(), F.month("chart_date").alias("month"), "chart_date"
    ).agg(F.sum("num_streams").alias("day_streams"))
    monthly = daily.groupBy("country_id", "year", "month").agg(
        (F.sum("day_streams").cast("double") / F.count(F.lit(1))).alias("mean_daily_streams")
    )
    named = joins.lookup(monthly, regions.select("country_id", "country"), "country_id")
    return named.select("country", "year", "month", "mean_daily_streams")


def country_top_song_by_streams(charts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per country and year, the songs with the most top200 streams (ties kept)."""
    rows = joins.restrict_to(charts.where(F.col("chart") == "top200"), regions, "country_id")
    sums = rows.groupBy("country_id", year_of_chart_date(), "song_id").agg(F.sum("num_streams").alias("streams"))
    winners = ranking.top_per_group(sums, ["country_id", "year"], "streams")
    named = joins.lookup(winners, regions.select("country_id", "country"), "country_id")
    return named.select("country", "year", "song_id", "streams")


def artist_stream_share(charts: DataFrame, song_artists: DataFrame, regions: DataFrame) -> DataFrame:
    """Per country and year, each linked artist's share of the country's top200 streams.

    A row counts once per distinct artist of its song.  Rows are dealt by song before
    they are summed, so no task holds all the songs of a large file part.  Runs one job
    eagerly to checkpoint the sums per song.
    """
    rows = joins.restrict_to(
        charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull()),
        regions,
        "country_id",
    )
    keys = ["country_id", "year", "song_id"]
    dealt = rows.select("country_id", year_of_chart_date(), "song_id", "num_streams").repartition(*keys)
    per_song = materialize(dealt.groupBy(*keys).agg(F.sum("num_streams").alias("streams")))
    totals = per_song.groupBy("country_id", "year").agg(F.sum("streams").alias("country_total"))
    per_artist = (
        joins.fan_out_to_artists(per_song, song_artists, distinct_links=True)
        .groupBy("country_id", "year", "artist_id")
        .agg(F.sum("streams").alias("artist_streams"))
    )
    named = joins.lookup(per_artist.join(totals, ["country_id", "year"]), regions.select("country_id", "country"), "country_id")
    return named.select(
        "country", "year", "artist_id", "artist_streams", "country_total",
        (F.col("artist_streams") / F.col("country_total")).alias("share"),
    )


def rolling_7day_streams(charts: DataFrame) -> DataFrame:
    """Per song, country and charted top200 day: streams of that day and the six
    calendar days before it, and how many of those days have rows."""
    daily = (
        charts.where(F.col("chart") == "top200")
        .groupBy("song_id", "country_id", "chart_date")
        .agg(F.sum("num_streams").alias("day_streams"))
    )
    window = (
        Window.partitionBy("song_id", "country_id")
        .orderBy(F.unix_date("chart_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "song_id", "country_id", "chart_date",
        F.sum("day_streams").over(window).alias("streams_7d"),
        F.count(F.lit(1)).over(window).cast("int").alias("days_7d"),
    )


def country_chart_overlap(charts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per year and pair of countries with top200 songs: shared songs and Jaccard index.

    Songs are first grouped by the set of countries they reached in a year
    (at most one entry per region); songs with the same set share one row
    with a song count, so an evergreen song present everywhere costs nothing
    extra.  Each distinct set then yields its country pairs, weighted by its
    song count.  The pair grid per year comes from the per-country sizes.
    Runs one job eagerly to checkpoint the song sets.
    """
    names = regions.select("country_id", "country")
    sets = materialize(
        joins.lookup(charts.where(F.col("chart") == "top200"), names, "country_id")
        .select(year_of_chart_date(), "country", "country_id", "song_id")
        .distinct()
    )
    sizes = sets.groupBy("year", "country", "country_id").agg(F.count(F.lit(1)).alias("n"))
    members = sets.groupBy("year", "song_id").agg(
        F.sort_array(F.collect_set(F.struct("country", "country_id"))).alias("members")
    )
    weighted = members.groupBy("year", "members").agg(F.count(F.lit(1)).alias("songs"))
    pairs_of_set = F.flatten(
        F.transform(
            "members",
            lambda a, i: F.transform(
                F.slice("members", i + 2, F.size("members")), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    shared = (
        weighted.select("year", "songs", F.explode(pairs_of_set).alias("p"))
        .select(
            "year", "songs",
            F.col("p.a.country").alias("ca"), F.col("p.a.country_id").alias("ia"),
            F.col("p.b.country").alias("cb"), F.col("p.b.country_id").alias("ib"),
        )
        .groupBy("year", "ca", "ia", "cb", "ib")
        .agg(F.sum("songs").alias("shared"))
    )
    before = (F.col("ca") < F.col("cb")) | ((F.col("ca") == F.col("cb")) & (F.col("ia") < F.col("ib")))
    sa = sizes.select("year", F.col("country").alias("ca"), F.col("country_id").alias("ia"), F.col("n").alias("na"))
    sb = sizes.select("year", F.col("country").alias("cb"), F.col("country_id").alias("ib"), F.col("n").alias("nb"))
    grid = sa.join(sb, "year").where(before)
    pairs = grid.join(shared, ["year", "ca", "ia", "cb", "ib"], "left").fillna(0, ["shared"])
    return pairs.select(
        "year",
        F.col("ca").alias("country_a"),
        F.col("cb").alias("country_b"),
        F.col("shared"),
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


def country_similarity_top_k(charts: DataFrame, regions: DataFrame, k: int = 3) -> DataFrame:
    """Per year and country, the ``k`` countries with the most similar top200
    song sets (Jaccard index, ties by name), from the pair overlaps."""
    pairs = country_chart_overlap(charts, regions)
    both = pairs.select(
        "year", F.col("country_a").alias("country"), F.col("country_b").alias("other_country"), "shared", "jaccard"
    ).unionByName(
        pairs.select(
            "year", F.col("country_b").alias("country"), F.col("country_a").alias("other_country"), "shared", "jaccard"
        )
    )
    top = ranking.top_k_per_group(
        both, ["year", "country"], [F.col("jaccard").desc(), F.col("other_country").asc()], k
    )
    return top.select("year", "country", F.col("rank").cast("int"), "other_country", "jaccard", "shared")


def week_start(day) -> "F.Column":
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def new_entries_per_week(charts: DataFrame) -> DataFrame:
    """Weekly counts of distinct rows labelled NEW_ENTRY and RE_ENTRY per country and chart."""
    rows = charts.where(F.col("move").isin("NEW_ENTRY", "RE_ENTRY")).distinct()
    return rows.groupBy("country_id", "chart", week_start(F.col("chart_date")).alias("week_start")).agg(
        F.count(F.when(F.col("move") == "NEW_ENTRY", F.lit(1))).alias("new_entries"),
        F.count(F.when(F.col("move") == "RE_ENTRY", F.lit(1))).alias("re_entries"),
        F.count_distinct("song_id").alias("songs"),
    )


def song_peak_weeks(charts: DataFrame) -> DataFrame:
    """Per song, country and chart: the best position reached, in how many
    weeks (Monday start) it was reached, and the first such week.

    The window finding the peak holds one song's rows in one country and chart.
    """
    keys = ["song_id", "country_id", "chart"]
    peak = F.min("chart_pos").over(Window.partitionBy(*keys))
    at_peak = charts.select(*keys, "chart_date", "chart_pos").withColumn("peak_pos", peak).where("chart_pos = peak_pos")
    return at_peak.groupBy(*keys, "peak_pos").agg(
        F.count_distinct(week_start(F.col("chart_date"))).alias("weeks_at_peak"),
        F.min(week_start(F.col("chart_date"))).alias("first_peak_week"),
    ).select(*keys, "peak_pos", "weeks_at_peak", "first_peak_week")


def country_chart_turnover(charts: DataFrame) -> DataFrame:
    """Per country, chart and week (Monday start): songs listed that week, how
    many were not listed the week before, and their share.

    Distinct (country, chart, week, song) rows are made once; a song is new in a
    week if its last week before that in the same country and chart is not the
    preceding one.
    """
    keys = ["country_id", "chart", "week_start"]
    weekly = charts.select(
        "country_id", "chart", week_start(F.col("chart_date")).alias("week_start"), "song_id"
    ).distinct()
    own_weeks = Window.partitionBy("song_id", "country_id", "chart").orderBy("week_start")
    stayed = F.lag("week_start").over(own_weeks) == F.date_sub("week_start", 7)
    return weekly.withColumn("_stayed", F.coalesce(stayed, F.lit(False))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("songs"), F.count_if(~F.col("_stayed")).alias("new_songs")
    ).withColumn("turnover", F.col("new_songs") / F.col("songs"))


def artist_first_no1(charts: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Per existing artist, country and chart: the first day one of the
    artist's songs reached No. 1, and that song (the smallest id on that day).

    The first No. 1 day is found per song before the bridge join, so the join
    sees one row per (song, country, chart).
    """
    keys = ["country_id", "chart"]
    first_per_song = (
        charts.where(F.col("chart_pos") == 1)
        .groupBy("song_id", *keys)
        .agg(F.min("chart_date").alias("first_day"))
    )
    links = song_artists.select("song_id", "artist_id").distinct().join(artists, "artist_id", "inner")
    credited = first_per_song.join(links, "song_id", "inner")
    firsts = ranking.first_per_group(
        credited, ["artist_id", *keys], [F.col("first_day").asc(), F.col("song_id").asc()]
    )
    return firsts.select("artist_id", "artist", *keys, "first_day", "song_id")


def daily_country_streams(charts: DataFrame, global_country_id: int = 0) -> DataFrame:
    """Top200 streams per day and country, with the share of the Global chart's day total."""
    daily = (
        charts.where(F.col("chart") == "top200")
        .groupBy("chart_date", "country_id")
        .agg(F.sum("num_streams").alias("streams"), F.count(F.lit(1)).alias("entries"))
    )
    same_day = Window.partitionBy("chart_date")
    global_streams = F.max(F.when(F.col("country_id") == global_country_id, F.col("streams"))).over(same_day)
    return daily.withColumn("_global", global_streams).select(
        "chart_date", "country_id", "streams", "entries",
        F.when(F.col("_global") != 0, F.col("streams") / F.col("_global")).alias("global_share"),
    )


def no1_longest_streak(charts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per country, chart and year, the songs with the longest run of consecutive
    No. 1 days (a run belongs to the year it starts in; ties kept)."""
    rows = joins.restrict_to(charts.where(F.col("chart_pos") == 1), regions, "country_id")
    song_runs = runs.day_runs(rows, ["country_id", "chart", "song_id"])
    song_runs = song_runs.withColumn("year", F.year("run_start"))
    longest = ranking.first_per_group(
        song_runs,
        ["country_id", "chart", "year", "song_id"],
        [F.col("run_days").desc(), F.col("run_start").asc()],
    )
    winners = ranking.top_per_group(longest, ["country_id", "chart", "year"], "run_days")
    named = joins.lookup(winners, regions.select("country_id", "country"), "country_id")
    return named.select(
        "country", "chart", "year", "song_id",
        F.col("run_days").alias("streak_days"), F.col("run_start").alias("first_day"),
    )


def song_days_at_no1(charts: DataFrame) -> DataFrame:
    """Per song, country and chart: distinct No. 1 days, No. 1 rows, first and last day."""
    return (
        charts.where(F.col("chart_pos") == 1)
        .groupBy("song_id", "country_id", "chart")
        .agg(
            F.count_distinct("chart_date").alias("days_at_no1"),
            F.count(F.lit(1)).alias("entries"),
            F.min("chart_date").alias("first_day"),
            F.max("chart_date").alias("last_day"),
        )
    )


def song_artist_credits(charts: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """A song dimension: each charted song, its smallest title and its artists.

    ``artist_ids`` are the distinct existing artists ascending; ``artists``
    their names in the same order (NULL names kept).
    """
    # Distinct (song, title) pairs first (a hash aggregation on the raw rows);
    # the smallest title is then taken over the pairs.
    titles = charts.groupBy("song_id", "song").agg(F.count(F.lit(1)).alias("_n"))
    songs = titles.groupBy("song_id").agg(F.min("song").alias("title"))
    links = song_artists.select("song_id", "artist_id").distinct().join(artists, "artist_id", "inner")
    credits = links.groupBy("song_id").agg(
        F.sort_array(F.collect_list(F.struct("artist_id", "artist"))).alias("_credits")
    )
    empty_ids = F.array().cast("array<bigint>")
    empty_names = F.array().cast("array<string>")
    return songs.join(credits, "song_id", "left").select(
        "song_id",
        "title",
        F.coalesce(F.transform("_credits", lambda c: c["artist_id"]), empty_ids).alias("artist_ids"),
        F.coalesce(F.transform("_credits", lambda c: c["artist"]), empty_names).alias("artists"),
    )


def no1_changes(charts: DataFrame) -> DataFrame:
    """Per country and chart, the listed days whose No. 1 (smallest song id at
    position 1) differs from the previous listed day's."""
    leaders = (
        charts.where(F.col("chart_pos") == 1)
        .groupBy("country_id", "chart", "chart_date")
        .agg(F.min("song_id").alias("song_id"))
    )
    order = Window.partitionBy("country_id", "chart").orderBy("chart_date")
    with_prev = leaders.select(
        "country_id", "chart", "chart_date", "song_id",
        F.lag("chart_date").over(order).alias("previous_day"),
        F.lag("song_id").over(order).alias("previous_song_id"),
    )
    return with_prev.where(
        F.col("previous_day").isNotNull() & (F.col("song_id") != F.col("previous_song_id"))
    )


def artist_namesakes(artists: DataFrame) -> DataFrame:
    """Names held by two or more artist ids, with those ids ascending."""
    return (
        artists.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.sort_array(F.collect_set("artist_id")).alias("artist_ids"))
        .withColumn("n_ids", F.size("artist_ids").cast("bigint"))
        .where(F.col("n_ids") >= 2)
        .select("artist", "n_ids", "artist_ids")
    )


def chart_yearly_summary(charts: DataFrame) -> DataFrame:
    """Rows, streams and distinct songs per year, chart and country, with
    subtotals per year and chart (level 2) and per year (level 1).

    Rows are summed per song and country, then per song and chart, then per song
    and year.  Each level counts the songs in the sums of its own grain, so no
    level needs a distinct count, and each starts from a smaller table.
    """
    sums = [F.sum("_rows").alias("_rows"), F.sum("_streams").alias("_streams")]
    per_song = charts.groupBy(year_of_chart_date(), "chart", "country_id", "song_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("num_streams").alias("_streams")
    )
    per_chart = per_song.groupBy("year", "chart", "song_id").agg(*sums)
    per_year = per_chart.groupBy("year", "song_id").agg(*sums)

    def totals(level: int, songs: DataFrame, keys: list[str]) -> DataFrame:
        summed = songs.where(F.col("year").isNotNull()).groupBy(*keys).agg(
            F.sum("_rows").alias("n_rows"), F.sum("_streams").alias("streams"), F.count("song_id").alias("songs")
        )
        above = [F.col(c) if c in keys else F.lit(None).cast(charts.schema[c].dataType).alias(c) for c in ("chart", "country_id")]
        return summed.select(F.lit(level).alias("level"), "year", *above, "n_rows", "streams", "songs")

    countries = totals(3, per_song, ["year", "chart", "country_id"])
    return countries.union(totals(2, per_chart, ["year", "chart"])).union(totals(1, per_year, ["year"]))


def artist_chart_presence(charts: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Per existing artist, chart and year: distinct days, distinct countries, best position.

    One scan with two grouping sets leaves one row per day and one per country
    of a song's year, and only these meet the bridge.
    """
    keys = ["song_id", "chart", "year"]
    per_song = charts.select("song_id", "chart", year_of_chart_date(), "chart_date", "country_id", "chart_pos").groupingSets(
        [[*keys, "chart_date"], [*keys, "country_id"]], *keys, "chart_date", "country_id"
    ).agg(F.min("chart_pos").alias("best"))
    links = joins.existing_artist_links(song_artists, artists).select("song_id", "artist_id").distinct()
    # One row per day and one per country of an artist's year, so that plain counts suffice.
    per_artist = per_song.join(links, "song_id").groupBy("artist_id", "chart", "year", "chart_date", "country_id").agg(F.min("best").alias("best"))
    presence = per_artist.groupBy("artist_id", "chart", "year").agg(
        F.count("chart_date").alias("days"),
        F.count("country_id").alias("countries"),
        F.min("best").alias("best_pos"),
    )
    return presence.join(artists, "artist_id", "inner").select(
        "artist_id", "artist", "chart", "year", "days", "countries", "best_pos"
    )


def artist_no1_spread(charts: DataFrame, regions: DataFrame, song_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Per existing artist, chart and country: the first No. 1 day and how many
    days after the artist's first No. 1 in any country it came.

    The Global chart is no country.  The bridge join sees one row per (song,
    chart, country); the window holds at most one row per region.
    """
    countries = regions.where(F.col("country_id") != 0).select("country_id", "country")
    per_song = charts.where(F.col("chart_pos") == 1).groupBy("song_id", "chart", "country_id").agg(F.min("chart_date").alias("first_day"))
    links = joins.existing_artist_links(song_artists, artists).select("song_id", "artist_id").distinct()
    firsts = (
        per_song.join(countries, "country_id")
        .join(links, "song_id")
        .groupBy("artist_id", "chart", "country")
        .agg(F.min("first_day").alias("first_day"))
    )
    earliest = F.min("first_day").over(Window.partitionBy("artist_id", "chart"))
    return firsts.withColumn("days_after_first", F.date_diff("first_day", earliest)).join(artists, "artist_id").select(
        "artist_id", "artist", "chart", "country", "first_day", "days_after_first"
    )


def country_lead_lag(charts: DataFrame, regions: DataFrame, chart: str = "top200") -> DataFrame:
    """Per pair of countries, which one lists their shared songs first.

    Each song becomes one row with its entry day per country (at most one per
    region).  Its pairs of countries are formed and counted within the task, so
    only one row per pair of countries leaves it.
    """
    countries = regions.where(F.col("country_id") != 0).select("country_id", "country")
    entries = charts.where(F.col("chart") == chart).groupBy("song_id", "country_id").agg(F.min("chart_date").alias("day"))
    songs = entries.join(countries, "country_id").groupBy("song_id").agg(F.collect_list(F.struct("country", "day")).alias("entries"))
    first = songs.select("entries", F.explode("entries").alias("a"))
    pairs = first.select("a", F.explode(F.filter("entries", lambda b: b["country"] > F.col("a.country"))).alias("b"))
    lag = pairs.select(
        F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), F.date_diff("b.day", "a.day").alias("lag")
    )
    return lag.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_if(F.col("lag") > 0).alias("a_first"),
        F.count_if(F.col("lag") < 0).alias("b_first"),
        F.count_if(F.col("lag") == 0).alias("same_day"),
        F.avg("lag").alias("mean_lag_days"),
    )


def song_stream_spikes(charts: DataFrame, window: int = 7, factor: float = 3) -> DataFrame:
    """Days on which a song's top200 streams in a country are at least ``factor``
    times their usual level, the median of the ``window`` (odd) listed days before.

    Exact copies of a row count once.  A day with fewer earlier days is not judged.
    """
    if window < 1 or window % 2 == 0:
        raise ValueError(f"window must be odd and positive, not {window}")
    rows = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull()).repartition("song_id", "country_id").distinct()
    daily = rows.groupBy("song_id", "country_id", "chart_date").agg(F.sum("num_streams").alias("streams"))
    before = Window.partitionBy("song_id", "country_id").orderBy("chart_date").rowsBetween(-window, -1)
    judged = daily.withColumn("_before", F.sort_array(F.collect_list("streams").over(before))).where(F.size("_before") == window)
    usual = judged.withColumn("usual", F.get("_before", F.lit(window // 2)))
    return usual.where((F.col("streams") > 0) & (F.col("streams") >= F.col("usual") * factor)).select(
        "song_id", "country_id", "chart_date", "streams", "usual",
        F.when(F.col("usual") != 0, F.col("streams") / F.col("usual")).alias("ratio"),
    )
