"""Jobs on networks of addresses: traffic from listed networks, and blocklists of scanners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipaddr import address_bits, canonical_ip, network_text
from ..session import checkpointed, job_dir
from ..sources.lines import read_table
from ..sources.sinks import replace_file, write_text
from .common import requests


def latest(label: str = "label", at: str = "labeled_at") -> Column:
    """The aggregate that finds the latest label (ties: the smallest, null last), as a struct with ``label``."""
    return F.min(F.struct((-F.unix_micros(at)).alias("age"), F.col(label).isNull().alias("none"), F.col(label).alias("label")))


def listed_networks(feeds: DataFrame) -> DataFrame:
    """``(bits, source, label)``: the networks and single addresses that each source lists now.

    An entry is an address, alone or with ``/`` and a length; other entries are ignored.
    """
    written = r"^([^/]*)(?:/(0|[1-9][0-9]{0,2}))?\z"
    ip = F.when(F.col("ip").rlike(written), canonical_ip(F.regexp_extract("ip", written, 1)))
    size = F.regexp_extract("ip", written, 2).try_cast("int")
    rows = feeds.select(address_bits(ip).alias("bits"), size.alias("size"), "source", "label", "labeled_at")
    rows = rows.where("bits is not null and (size is null or size < length(bits))")
    network = F.when(F.col("size").isNull(), F.col("bits")).otherwise(F.substr("bits", F.lit(1), F.col("size") + 1))
    said = rows.groupBy(network.alias("bits"), "source").agg(latest().alias("said"))
    return said.select("bits", "source", "said.label").where("label is not null")


def requests_by_listed_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and addresses of each network that outside feeds list, each request under its narrowest listing.

    Requests are counted by address first. Each address then meets only networks of a
    length that some feed uses, at most 162, in an equality join.
    """
    listed = checkpointed(listed_networks(read_table(spark, tables_dir, "feed_labels")))
    per_ip = requests(spark, tables_dir, ["ip"]).groupBy("ip").agg(F.count("*").alias("hits"))
    lengths = [row["length"] for row in listed.select(F.length("bits").alias("length")).distinct().collect()]
    bits = per_ip.select("ip", "hits", address_bits(F.col("ip")).alias("own"))
    candidates = F.array(*(F.substring("own", 1, n) for n in lengths)) if lengths else F.array().cast("array<string>")
    met = bits.select("ip", "hits", F.explode(F.array_distinct(candidates)).alias("bits")).join(listed.select("bits").distinct(), "bits")
    narrowest = met.groupBy("ip", "hits").agg(F.max_by("bits", F.length("bits")).alias("bits"))
    counts = narrowest.groupBy("bits").agg(F.sum("hits").alias("requests"), F.count("*").alias("ips"))
    return counts.join(listed, "bits").select(network_text(F.col("bits")).alias("network"), "source", "label", "requests", "ips")


def widest_networks(scanners: DataFrame, known: DataFrame, widest: dict[str, int]) -> DataFrame:
    """``(bits, ip)``: for each of ``scanners(ip)``, the widest network without any of ``known(ip)``.

    ``widest`` gives the fewest bits of a network for each family. Each address is listed
    under all networks it may fall into, so a network is free if no known one is under it.
    """
    def sized(addresses: DataFrame) -> DataFrame:
        bits = address_bits(F.col("ip"))
        least = F.when(F.startswith(bits, F.lit("4")), widest["4"]).otherwise(widest["6"])
        return addresses.select("ip", bits.alias("own"), F.substr(bits, F.lit(1), least + 1).alias("around"))

    def under(addresses: DataFrame) -> DataFrame:
        sizes = F.sequence(F.length("around"), F.length("own"))
        return addresses.select("ip", "own", F.explode(sizes).alias("size")).select("ip", F.substr("own", F.lit(1), F.col("size")).alias("bits"))

    scanning = sized(scanners)
    near = sized(known).join(scanning.select("around").distinct(), "around", "left_semi")  # the others share no network with a scanner
    free = under(scanning).join(under(near).select("bits").distinct(), "bits", "left_anti")
    return free.groupBy("ip").agg(F.min_by("bits", F.length("bits")).alias("bits"))


def build_blocklist(spark: SparkSession, tables_dir: str, widest_v4: int = 24, widest_v6: int = 48, place: str | None = None) -> DataFrame:
    """The widest networks that hold scanners and no other known client, with the requests from them.

    The networks are also saved as text, one per line, over the list saved before.
    """
    labels = read_table(spark, tables_dir, "client_labels").where(canonical_ip(F.col("ip")).isNotNull())
    from_labels = labels.groupBy(canonical_ip(F.col("ip")).alias("ip")).agg(latest().alias("said")).select("ip", "said.label")
    hits = requests(spark, tables_dir, ["ip"]).groupBy("ip").agg(F.count("*").alias("hits"))
    clients = checkpointed(from_labels.join(hits, "ip", "full").select("ip", F.coalesce(F.col("label") == "scanner", F.lit(False)).alias("scans"), F.coalesce("hits", F.lit(0)).alias("hits")))
    scanners = clients.where("scans")
    blocked = widest_networks(scanners.select("ip"), clients.where("not scans").select("ip"), {"4": widest_v4, "6": widest_v6})
    # a network without known clients gets requests from scanners only
    out = checkpointed(blocked.join(scanners, "ip").groupBy("bits").agg(F.count("*").alias("scanners"), F.sum("hits").cast("bigint").alias("hits")).select(network_text(F.col("bits")).alias("network"), "scanners", "hits"))
    replace_file(out.select("network").orderBy("network"), place or f"{job_dir(spark, 'blocklist', tables_dir)}/blocklist.txt", lambda table, path: write_text(table, path, "network"))
    return out


def label_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the label its client had at that time, and when that label was given.

    The few labels of an address are packed into one row, in order of time. Each request
    meets that row once and looks up the last label before it, so requests are never sorted.
    """
    labels = read_table(spark, tables_dir, "client_labels").select(canonical_ip(F.col("ip")).alias("ip"), "label", "labeled_at").where("ip is not null")
    each = labels.groupBy("ip", "labeled_at").agg(F.min("label").alias("label"))  # nulls do not count for the minimum
    known = each.groupBy("ip").agg(F.sort_array(F.collect_list(F.struct("labeled_at", "label"))).alias("known"))
    past = F.filter("known", lambda x: x["labeled_at"] <= F.col("ts"))
    joined = requests(spark, tables_dir, ["ip", "ts"]).join(known, "ip", "left").withColumn("then", F.try_element_at(past, F.lit(-1)))
    return joined.select("file_id", "line_no", "ip", "ts", "then.label", "then.labeled_at")
