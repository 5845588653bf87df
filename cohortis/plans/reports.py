"""Install, activity and attribution reports over the whole tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortis.operators import analytics as an
from cohortis.operators import retention as ret
from cohortis.operators.events import attribution_rows
from cohortis.session import work_dir
from cohortis.sources.log import as_current_version, tracking_events, tracking_legacy


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return attribution_rows(tracking_events(spark, root))


def network_install_summary(spark: SparkSession, root: str) -> DataFrame:
    """Install rows and devices per UTC install day and network."""
    return an.network_install_summary(_rows(spark, root))


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per app and UTC day of event time."""
    return an.daily_active_devices(_rows(spark, root))


def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active devices per app and day."""
    return an.daily_active_devices(_rows(spark, root), approximate=True)


def approx_network_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per network over the whole log."""
    return an.network_reach(_rows(spark, root))


def approx_return_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched quantiles of the install-to-activity delay per app."""
    return an.return_delay_quantiles(ret.match_install_activity(_rows(spark, root)))


def multi_install_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices installed more than once in an app."""
    return an.multi_install_devices(_rows(spark, root))


def attribution_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per installed device, how much activity carries the install's network and site."""
    return an.attribution_match_rate(_rows(spark, root))


def shared_device_ids(spark: SparkSession, root: str) -> DataFrame:
    """Device ids used in at least three apps."""
    return an.shared_device_ids(tracking_events(spark, root))


def top_networks_by_retained_installs(spark: SparkSession, root: str) -> DataFrame:
    """For each app, the five networks with the most retained installs."""
    return an.top_networks_by_retained_installs(ret.install_retention(_rows(spark, root)))


def install_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention rates per app, network, site and install day."""
    return an.install_cohort_retention(ret.retention_flags(_rows(spark, root)))


def daily_retention_rates(spark: SparkSession, root: str) -> DataFrame:
    """Retention rates per app and install day over all installed devices."""
    return an.daily_retention_rates(ret.retention_flags(_rows(spark, root)))


def reinstall_attribution_changes(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose anchor install is credited to another network than an earlier install."""
    return an.reinstall_attribution_changes(_rows(spark, root))


def first_purchase_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per app and network, when installed devices first buy."""
    bought = tracking_events(spark, root).where(F.col("event_annotation") == "iap")
    return an.first_purchase_timing(_rows(spark, root), attribution_rows(bought).where("t is not null"))


def legacy_log_union(spark: SparkSession, root: str) -> DataFrame:
    """Both record versions as one log in the current columns."""
    return tracking_events(spark, root).unionByName(as_current_version(tracking_legacy(spark, root)))


def cross_version_install_retention(spark: SparkSession, root: str) -> DataFrame:
    """Install retention over both record versions taken together."""
    return ret.install_retention(attribution_rows(legacy_log_union(spark, root)))


def device_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked into physical devices across apps and both record versions."""
    from cohortis.operators.identity import identity_graph

    return identity_graph(legacy_log_union(spark, root))


def identity_resolved_retention(spark: SparkSession, root: str) -> DataFrame:
    """Install retention keyed by the linked physical device."""
    from cohortis.operators.identity import identity_graph, resolve_to_components

    graph = identity_graph(legacy_log_union(spark, root))
    ev = resolve_to_components(tracking_events(spark, root), graph)
    return ret.install_retention(attribution_rows(ev, device="physical_device"))


def retention_propensity_model(spark: SparkSession, root: str, cutoff: int | None = None) -> DataFrame:
    """Scores recent installs by the chance of activity three or more days later.

    Trained on installs before ``cutoff`` (epoch seconds); left out, the cutoff
    puts the 14 scored days just before the last three days of installs.
    """
    from cohortis.operators.propensity import default_cutoff, first_day_features, train_and_score

    work_dir(spark)  # where the features are checkpointed
    ev = tracking_events(spark, root)
    features = first_day_features(ev, attribution_rows(ev)).checkpoint()
    return train_and_score(features, cutoff if cutoff is not None else default_cutoff(features))
