"""Identity resolution: group devices that share accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import connected_components
from footfall.operators.records import get_account_id
from footfall.operators.skew import with_group_aggregates
from footfall.schemas import DEVICE_DAY_KEY
from footfall.storage.scratch import materialize

# IDs with more links than this are treated as placeholder devices or demo accounts, not real users.
MAX_IDENTITY_LINKS = 10


def _with_min_device_id(logins: DataFrame) -> DataFrame:
    """Add each account's minimum device ID. Linking to it needs one edge per login, not per pair."""
    return with_group_aggregates(
        logins, ["uid"], spread_by=["mid"], anchor=(F.min, "mid")
    )


def _with_identity_group(devices: DataFrame, anchored_logins: DataFrame) -> DataFrame:
    groups = connected_components(anchored_logins.select("mid", "anchor")).toDF(
        "mid", "group_mid"
    )
    labelled = devices.join(groups, "mid", "left")
    return labelled.withColumn("group_mid", F.coalesce("group_mid", "mid"))


def build_identity_groups(events: DataFrame) -> DataFrame:
    """Label each device with its group's minimum device ID, device count and account count."""
    pairs = materialize(
        events.select("mid", get_account_id().alias("uid")).distinct(), "logins"
    )
    logins = pairs.dropna(subset="uid")
    # An account belongs to exactly one group, so count it once, under its minimum device ID.
    account_counts = (
        logins.groupBy("uid").agg(F.min("mid").alias("mid")).groupBy("mid").count()
    )
    devices = (
        pairs.select("mid")
        .distinct()
        .join(account_counts, "mid", "left")
        .fillna({"count": 0})
    )
    return with_group_aggregates(
        materialize(
            _with_identity_group(devices, _with_min_device_id(logins)), "groups"
        ),
        ["group_mid"],
        spread_by=["mid"],
        group_devices=(F.sum, F.lit(1)),
        group_accounts=(F.sum, "count"),
    ).drop("count")


def count_active_users(
    session_starts: DataFrame, max_links: int = MAX_IDENTITY_LINKS
) -> DataFrame:
    """Count active devices, resolved users and multi-device users per day."""
    activity = session_starts.select(
        *DEVICE_DAY_KEY, get_account_id().alias("uid")
    ).distinct()
    activity = materialize(activity, "sightings")
    logins = materialize(activity.select("mid", "uid").dropna().distinct(), "logins")
    logins = with_group_aggregates(
        logins, ["mid"], spread_by=["uid"], accounts=(F.sum, F.lit(1))
    )
    logins = with_group_aggregates(
        logins, ["uid"], spread_by=["mid"], devices=(F.sum, F.lit(1))
    )
    eligible_logins = logins.filter(F.greatest("accounts", "devices") <= max_links)
    eligible_logins = materialize(eligible_logins.select("mid", "uid"), "logins")
    return (
        _with_identity_group(
            activity.select(*DEVICE_DAY_KEY).distinct(),
            _with_min_device_id(eligible_logins),
        )
        .groupBy("dt", "group_mid")
        .count()
        .groupBy("dt")
        .agg(
            F.sum("count").alias("devices"),
            F.count("*").alias("people"),
            F.count_if(F.col("count") > 1).alias("multi_device_people"),
        )
    )
