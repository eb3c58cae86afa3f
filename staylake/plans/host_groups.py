"""Host ids behind which the same people run listings together.

Hosts are tied by traits that they would hardly share by chance:

* a listing that passes from one id to another;
* a calendar: in the same area and for the same kind of room, two listings ask
  the same prices and have the same free nights for four months in a row,
  while both keep changing;
* a name of several words, such as a company's, or a profile of name, start date
  and home area, so rare that chance gives it to less than 0.02 hosts.

The rarer a trait, the more it weighs. Hosts and traits take turns in adopting
the label that most of their weight speaks for, so a host that one common
trait ties to a group stays with the hosts it shares more with. Hosts meet at
their traits, never pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.text import area_key
from staylake.sources.storage import computed_once

CALENDAR_MONTHS = 4
CHANCE_HOSTS = 0.02


def passed_listings(latest: DataFrame) -> DataFrame:
    """(host_id, kind, trait) for each host that held a listing."""
    return latest.select("host_id", F.lit("listing").alias("kind"), F.col("listing_id").cast("string").alias("trait"))


def calendars(latest: DataFrame) -> DataFrame:
    """(host_id, kind, trait) for each run of months in which a listing's price and free nights kept changing."""
    months = Window.partitionBy("listing_id").orderBy("month_year")
    run = months.rowsBetween(1 - CALENDAR_MONTHS, 0)
    seen = latest.where("price IS NOT NULL AND availability_30 IS NOT NULL").select(
        "host_id",
        "month_year",
        area_key("listing_neighbourhood").alias("area"),
        "room_type",
        F.collect_list("price").over(run).alias("prices"),
        F.collect_list("availability_30").over(run).alias("nights"),
        F.lag("month_year", CALENDAR_MONTHS - 1).over(months).alias("first_month"),
    )
    changing = [F.size(F.array_distinct(c)) >= CALENDAR_MONTHS - 1 for c in ("prices", "nights")]
    whole = F.col("first_month") == F.add_months("month_year", 1 - CALENDAR_MONTHS)
    trait = F.to_json(F.struct("area", "room_type", "month_year", "prices", "nights"))
    return seen.where(whole & changing[0] & changing[1]).select("host_id", F.lit("calendar").alias("kind"), trait.alias("trait"))


def known_names(latest: DataFrame) -> DataFrame:
    named = latest.where("host_id IS NOT NULL AND host_name != 'Unknown'")
    return named.select("host_id", F.upper(F.trim("host_name")).alias("name"), "host_since", "host_neighbourhood").distinct()


def rare_names(latest: DataFrame, hosts: int) -> DataFrame:
    """(host_id, kind, trait) for hosts that share a name whose words seldom come together.

    Were words drawn one by one, each as often as hosts have it, chance would
    give the name to the product of their shares, times all hosts.
    """
    names = known_names(latest).select("host_id", "name").distinct()
    words = F.explode(F.array_distinct(F.split("name", r"\s+"))).alias("word")
    common = names.select("host_id", words).groupBy("word").agg(F.count_distinct("host_id").alias("of_word"))
    shared = names.groupBy("name").agg(F.count(F.lit(1)).alias("twins")).where("twins > 1")
    by_chance = hosts * F.exp(F.sum(F.log(F.col("of_word") / hosts)))
    rare = shared.select("name", words).join(common, "word").groupBy("name").agg(by_chance.alias("by_chance")).where(F.col("by_chance") < CHANCE_HOSTS)
    return names.join(rare, "name").select("host_id", F.lit("name").alias("kind"), F.col("name").alias("trait"))


def rare_profiles(latest: DataFrame, hosts: int) -> DataFrame:
    """(host_id, kind, trait) for hosts whose name, start date and home area agree with another's, but not by chance."""
    profiles = known_names(latest).where("host_since IS NOT NULL AND host_neighbourhood != 'UNKNOWN'")
    names = profiles.groupBy("name").agg(F.count_distinct("host_id").alias("of_name"))
    starts = profiles.groupBy("host_since", "host_neighbourhood").agg(F.count_distinct("host_id").alias("of_start"))
    key = ["name", "host_since", "host_neighbourhood"]
    shared = profiles.groupBy(*key).agg(F.count(F.lit(1)).alias("twins")).where("twins > 1")
    rare = shared.join(names, "name").join(starts, key[1:]).where(F.col("of_name") * F.col("of_start") < CHANCE_HOSTS * hosts)
    return profiles.join(rare, key).select("host_id", F.lit("profile").alias("kind"), F.to_json(F.struct(*key)).alias("trait"))


def weighted_ties(traits: DataFrame, hosts: int) -> DataFrame:
    """(host_id, kind, trait, weight) for traits of two hosts or more; the weight is the trait's rarity in thousandths of a bit."""
    ties = traits.where("host_id IS NOT NULL AND trait IS NOT NULL").distinct()
    sharing = ties.groupBy("kind", "trait").agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
    weight = F.ceil(1000 * F.log2(F.lit(hosts + 1) / F.col("sharing"))).cast("long")
    return ties.join(sharing, ["kind", "trait"]).select("host_id", "kind", "trait", weight.alias("weight"))


def _adopt(ties: DataFrame, labels: DataFrame, given_by: list[str], taken_by: list[str]) -> DataFrame:
    """The label that most weight speaks for, the smallest of equals, for each host or trait of ``taken_by``."""
    votes = ties.join(labels, given_by).groupBy(*taken_by, "label").agg(F.sum("weight").alias("votes"))
    return votes.groupBy(*taken_by).agg(F.max_by("label", F.struct("votes", -F.col("label"))).alias("label"))


def propagate_labels(ties: DataFrame) -> DataFrame:
    """(host_id, label) once no host changes its label any more.

    Every turn raises the weight of ties whose two ends agree, or else lowers
    labels, so it comes to an end. Weights are integers: results don't depend
    on how rows are partitioned.
    """
    host, trait = ["host_id"], ["kind", "trait"]
    labels = ties.groupBy(*trait).agg(F.min("host_id").alias("label"))
    before = None
    while True:
        hosts = computed_once(_adopt(ties, labels, trait, host))
        now = hosts.agg(F.count(F.lit(1)), F.sum(F.xxhash64("host_id", "label").cast("decimal(38,0)"))).first()
        if now == before:
            return hosts
        before = now
        labels = _adopt(ties, hosts, host, trait)


def join_single_hosts(ties: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` in which hosts that have a label of their own take that of the group which they are tied to most.

    A host with a single tie is left behind when the host at the other end moves to closer ones.
    """
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("hosts"))
    grouped = computed_once(labels.join(sizes.where("hosts > 1"), "label").select("host_id", "label"))
    single = ties.join(grouped, "host_id", "left_anti")
    return grouped.union(_adopt(single, _adopt(ties, grouped, ["host_id"], ["kind", "trait"]), ["kind", "trait"], ["host_id"]))


def hosts_run_together(latest: DataFrame) -> DataFrame:
    """One row per host of a group: the group's smallest host id, its size and what ties the host to others in it.

    ``latest`` has one row per listing and month. Rows without a host count for
    nothing, and hosts that share no trait are left out.
    """
    hosts = latest.agg(F.count_distinct("host_id").alias("hosts")).first().hosts
    traits = passed_listings(latest).union(calendars(latest)).union(rare_names(latest, hosts)).union(rare_profiles(latest, hosts))
    ties = computed_once(weighted_ties(traits, hosts))
    labels = computed_once(join_single_hosts(ties, propagate_labels(ties)))
    agreed = ties.join(labels, "host_id")
    inside = agreed.groupBy("kind", "trait", "label").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = agreed.join(inside, ["kind", "trait", "label"]).groupBy("label", "host_id").agg(F.sort_array(F.collect_set("kind")).alias("shared"))
    groups = members.groupBy("label").agg(F.min("host_id").alias("group_id"), F.count(F.lit(1)).alias("group_hosts"))
    return members.join(groups, "label").select("group_id", "host_id", "group_hosts", F.array_join("shared", ", ").alias("shared"))
