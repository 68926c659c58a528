"""Counts and trends by CVE id year. All window functions here run on aggregated data with only a few rows per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sort_array,
    struct,
)

from patchmine.functions.identifiers import id_year
from patchmine.operators.frames import count_by_source
from patchmine.operators.ranking import percent
from patchmine.operators.records import catalog
from patchmine.operators.skew import salted_join


def yearly_report(tree: DataFrame, cves: DataFrame) -> DataFrame:
    """Count CVEs per year in the tree (``total``) and the store (``included``), with the percentage included."""
    years = count_by_source(
        "id_year",
        total=catalog(tree),
        included=cves.select(id_year("cve_id").alias("id_year")),
    )
    return years.filter(col("id_year").isNotNull()).withColumn(
        "percent", percent("included", "total")
    )


def yearly_trend(years: DataFrame) -> DataFrame:
    """Fit a least-squares line to a yearly report's totals by row position, ignoring gaps between years."""
    year_pos = row_number().over(Window.orderBy("id_year")) - 1
    global_window = Window.partitionBy()
    coefficients = {
        "slope": regr_slope("total", "year_pos").over(global_window),
        "intercept": regr_intercept("total", "year_pos").over(global_window),
    }
    fitted = col("intercept") + col("slope") * col("year_pos")
    return (
        years.select("id_year", year_pos.alias("year_pos"), "total")
        .withColumns(coefficients)
        .withColumn("fitted", fitted)
    )


def series_trends(years: DataFrame) -> DataFrame:
    """Fit separate least-squares lines to a yearly report's ``total`` and ``included`` series by calendar year."""
    regressions = [
        struct(
            lit(series).alias("series"),
            count("*").alias("n_years"),
            regr_slope(series, "id_year").alias("slope"),
            regr_intercept(series, "id_year").alias("intercept"),
        )
        for series in ("total", "included")
    ]
    return years.agg(array(*regressions).alias("lines")).select(inline("lines"))


def language_share_by_year(repository: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the count, percentage and running total of CVEs whose fixes touch each language, by year."""
    commit_languages = patches.select("url", "programming_language").distinct()
    cve_languages = salted_join(
        repository.select("cve_id", "url"), commit_languages, "url"
    )
    per_cve = cve_languages.groupBy("cve_id").agg(
        collect_set("programming_language").alias("languages")
    )
    # Each CVE has exactly one row at position 0, so summing those rows gives the year's CVE count.
    counts = (
        per_cve.select(
            id_year("cve_id").alias("id_year"),
            posexplode(sort_array("languages")).alias("place", "programming_language"),
        )
        .filter(col("id_year").isNotNull())
        .groupBy("id_year", "programming_language")
        .agg(count("*").alias("cves"), count_if(col("place") == 0).alias("firsts"))
    )
    cumulative_window = Window.partitionBy("programming_language").orderBy("id_year")
    return counts.select(
        "id_year",
        "programming_language",
        "cves",
        percent("cves", F.sum("firsts").over(Window.partitionBy("id_year"))).alias(
            "percent"
        ),
        F.sum("cves").over(cumulative_window).alias("cumulative_cves"),
    )
