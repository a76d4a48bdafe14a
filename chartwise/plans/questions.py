"""The six chart questions, with their tie and grouping variants.

Each function takes the chart tables as DataFrames and returns a lazy,
sorted answer.  Shared choices:

* rank on exact integer counts and totals, divide once at the end;
* aggregate before ranking and before the song-to-artist bridge, so skewed
  groups (the Global chart, evergreen songs, two charts, few years) are
  reduced by map-side partial aggregation before any shuffle;
* keep leaders with a rank window (partial ``WindowGroupLimit``), attach names
  after choosing winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.operators import joins, ranking

# Number of countries that stream totals are averaged over: a fixed constant of
# the chart questions, never computed from the data.
N_COUNTRIES = 69

TIES = ("all", "one", "value_match")


def song_total_streams(charts: DataFrame, song: str = "Shape of You", chart: str = "top200") -> DataFrame:
    """Total streams of one exact title on one chart, over all days and countries.

    Always one row; NULL when nothing matches.  Different song ids printed with
    the same title add up.
    """
    return charts.where((F.col("song") == song) & (F.col("chart") == chart)).agg(
        F.sum("num_streams").cast("bigint").alias("number_of_streams")
    )


def _no1_counts(charts: DataFrame, position: int, keep_null_titles: bool) -> DataFrame:
    rows = charts.where(F.col("chart_pos") == position)
    if not keep_null_titles:
        rows = rows.where(F.col("song").isNotNull())
    return rows.groupBy("chart", "song").agg(F.count(F.lit(1)).alias("n"))


def top_song_at_no1(
    charts: DataFrame,
    position: int = 1,
    n_countries: int = N_COUNTRIES,
    ties: str = "all",
) -> DataFrame:
    """Per chart, the title with the most entries at ``position``, as days per country.

    ``ties="all"`` keeps every tied title; ``"one"`` keeps the smallest title;
    ``"value_match"`` reports, under each chart, every (chart, title) group
    whose count equals that chart's maximum, NULL titles included.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}")
    counts = _no1_counts(charts, position, keep_null_titles=(ties == "value_match"))
    if ties == "all":
        winners = ranking.top_per_group(counts, ["chart"], "n")
    elif ties == "one":
        winners = ranking.first_per_group(counts, ["chart"], [F.col("n").desc(), F.col("song").asc()])
    else:
        winners = ranking.value_match_leaders(counts, ["chart"], "n")
    mean = (F.col("n").cast("double") / F.lit(float(n_countries))).alias("mean_time_in_pos_1")
    return winners.select("chart", "song", mean).orderBy(
        F.col("chart").desc(), F.col("mean_time_in_pos_1").desc(), F.col("song").asc_nulls_first()
    )


def monthly_no1_streams(charts: DataFrame, chart: str = "top200", position: int = 1) -> DataFrame:
    """Per month: streams of the rows at ``position`` divided by the days with such rows.

    Days are summed first (one row per day) and then averaged per month, which
    is the distinct-day count without a distinct aggregation.
    """
    rows = charts.where((F.col("chart") == chart) & (F.col("chart_pos") == position))
    daily = rows.groupBy(
        F.year("chart_date").alias("year"), F.month("chart_date").alias("month"), "chart_date"
    ).agg(F.sum("num_streams").alias("day_streams"))
    return (
        daily.groupBy("year", "month")
        .agg(
            (F.sum("day_streams").cast("double") / F.count(F.lit(1))).alias(
                "mean_number_of_daily_streams_in_no1"
            )
        )
        .orderBy("year", "month")
    )


# In the order of the saved answer; a song id occurs once per country and title.
MOST_CHARTED_ORDER = ("country", "song", "song_id")


def most_charted_songs(
    charts: DataFrame,
    regions: DataFrame,
    chart: str = "viral50",
    song_key: str = "id",
) -> DataFrame:
    """Per country, the songs with the most rows on ``chart`` (ties kept).

    ``song_key="id"`` counts per song id and shows its smallest title;
    ``song_key="id_title"`` treats each (id, exact title) pair as a song.
    Countries missing from ``regions`` drop out.
    """
    rows = charts.where(F.col("chart") == chart)
    # Count per exact title first (hash aggregation on the raw rows); the
    # smallest title per id is then taken over the much smaller counts.
    by_title = rows.groupBy("country_id", "song_id", "song").agg(F.count(F.lit(1)).alias("n"))
    if song_key == "id":
        counts = by_title.groupBy("country_id", "song_id").agg(
            F.sum("n").alias("n"), F.min("song").alias("song")
        )
    elif song_key == "id_title":
        counts = by_title
    else:
        raise ValueError("song_key must be 'id' or 'id_title'")
    winners = ranking.top_per_group(counts, ["country_id"], "n")
    named = joins.lookup(winners, regions.select("country_id", "country"), "country_id")
    return named.select(
        "country", "song_id", "song", F.col("n").alias("times_in_viral50")
    ).orderBy(*MOST_CHARTED_ORDER)


def yearly_song_streams(charts: DataFrame, chart: str = "top200") -> DataFrame:
    """Per year and song: sum of streams (NULL if all NULL) and row count."""
    return (
        charts.where(F.col("chart") == chart)
        .groupBy(F.year("chart_date").alias("year"), "song_id")
        .agg(F.sum("num_streams").alias("streams"), F.count(F.lit(1)).alias("entries"))
    )


def yearly_artist_totals(
    charts: DataFrame,
    song_artists: DataFrame,
    chart: str = "top200",
) -> DataFrame:
    """Per year and artist id: streams with full credit to every bridge row.

    Charts are first summed per year and song, so the bridge join sees one row
    per song and year instead of one per chart entry (an evergreen song with
    millions of entries costs one row).  Repeated bridge rows count again.
    """
    per_song = yearly_song_streams(charts, chart)
    credited = joins.fan_out_to_artists(per_song, song_artists)
    return credited.groupBy("year", "artist_id").agg(
        F.sum("streams").alias("total"), F.sum("entries").alias("entries")
    )


def average_decimal(total: Column, n_countries: int, precision: int, scale: int) -> Column:
    """``total / n_countries`` rounded half up to ``scale`` decimals.

    Fails the job (in any ANSI setting) when the value does not fit
    ``DECIMAL(precision, scale)``, instead of returning NULL.
    """
    divisor_digits = max(1, len(str(abs(int(n_countries)))))
    # Spark keeps max(6, ...) decimals of a quotient, so the dividend carries those asked for.
    quotient = total.cast("decimal(20,0)").cast(f"decimal({min(38, 21 + scale)},{scale + 1})") / F.lit(n_countries).cast(f"decimal({divisor_digits},0)")
    rounded = F.round(quotient, scale)
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return F.when(
        F.abs(rounded) >= limit,
        F.raise_error(
            F.concat(
                F.lit(f"value does not fit DECIMAL({precision},{scale}): "),
                rounded.cast("string"),
            )
        ),
    ).otherwise(rounded).cast(f"decimal({precision},{scale})")


def top_artist_per_year(
    charts: DataFrame,
    song_artists: DataFrame,
    artists: DataFrame,
    chart: str = "top200",
    n_countries: int = N_COUNTRIES,
    precision: tuple[int, int] = (14, 6),
    artist_key: str = "id",
    ties: str = "all",
) -> DataFrame:
    """Per year, the artist whose songs drew the most streams, averaged over countries.

    Every artist of a song gets the song's full streams.  ``artist_key="name"``
    merges artists who share an exact name (only existing artists with a
    name take part).  ``ties`` is ``"all"``, ``"one"`` (smallest name, NULL
    last, then smallest id; only existing artists compete) or
    ``"value_match"`` (totals equal to any year's maximum, reported under that
    year).  A value too large for ``precision`` stops the job.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}")
    p, s = precision
    names = artists.select("artist_id", F.col("artist").alias("artist_name"))
    if artist_key == "name":
        links = song_artists.join(
            names.where(F.col("artist_name").isNotNull()), "artist_id", "inner"
        ).select("song_id", "artist_name")
        per_song = yearly_song_streams(charts, chart)
        totals = (
            per_song.join(links, "song_id", "inner")
            .groupBy("year", "artist_name")
            .agg(F.sum("streams").alias("total"))
            .where(F.col("total").isNotNull())
        )
        if ties == "all":
            winners = ranking.top_per_group(totals, ["year"], "total")
        elif ties == "one":
            winners = ranking.first_per_group(totals, ["year"], [F.col("total").desc(), F.col("artist_name").asc()])
        else:
            winners = ranking.value_match_leaders(totals, ["year"], "total")
        named = winners
    elif artist_key == "id":
        totals = yearly_artist_totals(charts, song_artists, chart).where(F.col("total").isNotNull())
        if ties == "all":
            winners = ranking.top_per_group(totals, ["year"], "total")
            named = winners.join(names, "artist_id", "inner")
        elif ties == "one":
            competing = totals.join(names, "artist_id", "inner")
            named = ranking.first_per_group(
                competing,
                ["year"],
                [F.col("total").desc(), F.col("artist_name").asc_nulls_last(), F.col("artist_id").asc()],
            )
        else:
            matched = ranking.value_match_leaders(totals.select("year", "artist_id", "total"), ["year"], "total")
            named = matched.join(names, "artist_id", "inner")
    else:
        raise ValueError("artist_key must be 'id' or 'name'")
    return named.select(
        "year",
        "artist_name",
        average_decimal(F.col("total"), n_countries, p, s).alias("best_average_streams"),
    ).orderBy(F.col("year"), F.col("artist_name").asc_nulls_first())


def no1_holders(
    charts: DataFrame,
    regions: DataFrame,
    song_artists: DataFrame,
    artists: DataFrame,
    country: str | None = "Greece",
    position: int = 1,
    move: str = "SAME_POSITION",
) -> DataFrame:
    """Per chart and year, the artists of the songs with the most rows at
    ``position`` with label ``move`` in one country (a count of days, not a
    streak).

    ``country=None`` answers for every region at once and adds a ``country``
    column.  Winners are chosen before artists are attached: a winner without
    an existing artist vanishes with no runner-up, and identical rows are kept.
    """
    rows = charts.where((F.col("chart_pos") == position) & (F.col("move") == move))
    if country is None:
        rows = joins.restrict_to(rows, regions, "country_id")
        group = ["country_id", "chart", "year"]
    else:
        rows = joins.restrict_to(rows, regions.where(F.col("country") == country), "country_id")
        group = ["chart", "year"]
    counts = rows.groupBy(
        *group[:-1], F.year("chart_date").alias("year"), "song_id"
    ).agg(F.count(F.lit(1)).alias("max_days"))
    winners = ranking.top_per_group(counts, group, "max_days")
    links = song_artists.select("song_id", "artist_id")
    credited = winners.join(links, "song_id", "inner").join(artists, "artist_id", "inner")
    if country is None:
        named = joins.lookup(credited, regions.select("country_id", "country"), "country_id")
        return named.select("country", "chart", "year", "artist", "max_days").orderBy(
            "country", "chart", "year", F.col("artist").asc_nulls_first()
        )
    return credited.select("chart", "year", "artist", "max_days").orderBy(
        "chart", "year", F.col("artist").asc_nulls_first()
    )
