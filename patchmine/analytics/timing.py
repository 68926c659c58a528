"""Lead time between fix commits and CVE publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from patchmine.functions.diff_text import mail_date
from patchmine.operators.citations import dedupe_cves_by_id
from patchmine.operators.links import extract_commit_links
from patchmine.operators.skew import salted_join
from patchmine.sources.scratch import Scratch

_MICROSECONDS_PER_DAY = 86_400e6


def fix_lead_times(cves: DataFrame, commit_text: DataFrame) -> DataFrame:
    """Return commit counts, first and last fix dates, and ``lead_days`` for each linked CVE in a collected table.

    ``lead_days`` is the time from the last fix to publication, negative if the CVE was published first. Commit dates
    come from the patch's email header, regardless of whether its diff is valid.
    """
    scratch = Scratch(cves.sparkSession)
    cves = scratch.stage(
        cves.select("path", "cve_id", "date_published", "reference_urls")
    )
    commit_dates = commit_text.select("url", mail_date("patch").alias("written"))
    links = scratch.stage(extract_commit_links(cves).select("cve_id", "url").distinct())
    commits = salted_join(links, commit_dates, "url", "left")
    fix_stats = commits.groupBy("cve_id").agg(
        count("*").alias("commits"),
        count("written").alias("dated_commits"),
        F.min("written").alias("first_fix"),
        F.max("written").alias("last_fix"),
    )
    lead_days = (
        unix_micros("date_published") - unix_micros("last_fix")
    ) / _MICROSECONDS_PER_DAY
    return (
        dedupe_cves_by_id(cves, "date_published")
        .join(fix_stats, "cve_id")
        .withColumn("lead_days", lead_days)
    )
