"""Verdicts on page urls: explicit rules first, else whether the host is on a block list.

The list is held as a cascade of Bloom filters.  The first level encodes the
listed hosts, the next the other hosts that the first one lets through by
mistake, and so on, until a level makes no mistake.  As every host of the pages
took part, the answer is exact for each of them, and pages need no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bit_sets import bit_array, has_bit
from tidemark.workspace import table_path

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
BITS_PER_KEY = 12
HASHES = 5
#: A larger filter isn't sent to every task; hosts are then joined.
MAX_FILTER_BITS = 1 << 28


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``host``: after the first ``://``, in lower case; ``path``: from there to ``?``, ``#`` or the end.

    Both are empty for a NULL url and one without ``://``.
    """
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract("url", parts, 1), F.lit(""))
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit("")),
    })


def _first_fitting(rules: tuple, value: int) -> Column:
    """The verdict (0) or text (1) of the longest rule that fits host and path; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        host, slash, path = rule[1].partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


class FilterCascade:
    """Exact membership of keys in a list, for every key of a known universe."""

    def __init__(self, keys: DataFrame):
        """``keys``: distinct rows (key, listed), stored, as they are read for each level."""
        self.levels: list[tuple[Column, int]] = []
        encoded, others = keys.where("listed"), keys.where("not listed")
        while count := encoded.count():
            words = max(1, -(-count * BITS_PER_KEY // 64))
            self.levels.append((self._words(encoded, words, len(self.levels)), words))
            encoded, others = others.where(self._holds(len(self.levels) - 1, F.col("key"))).checkpoint(), encoded

    @staticmethod
    def _positions(key: Column, words: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(64 * words)) for i in range(HASHES)]

    def _words(self, keys: DataFrame, words: int, level: int) -> Column:
        place = F.explode(F.array(*self._positions(F.col("key"), words, level)))
        return bit_array(keys.select(place.alias("p")), words)

    def _holds(self, level: int, key: Column) -> Column:
        array, words = self.levels[level]
        return reduce(lambda a, b: a & b, [has_bit(array, p) for p in self._positions(key, words, level)])

    def lists(self, key: Column) -> Column:
        """Whether the list holds the key: the level at which it is absent tells."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(level, key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: tuple = RULES, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of any columns of these names.

    The longest fitting rule decides.  Pages without one share their host's
    standing: a host is listed, and blocked, if the rules block more of its
    pages than they allow.  Urls without a host are allowed.  Repeated rows are
    judged alike.
    """
    pages = with_host_and_path(pages).withColumn("rule", _first_fitting(rules, 1))
    pages = pages.withColumn("verdict", _first_fitting(rules, 0))
    leaning = F.coalesce(F.sum(F.when(F.col("verdict") == "block", 1).when(F.col("verdict") == "allow", -1)), F.lit(0))
    hosts = pages.groupBy(F.col("host").alias("key")).agg((leaning > 0).alias("listed")).checkpoint()
    if hosts.where("listed").count() * BITS_PER_KEY > max_filter_bits:
        listed = hosts.where("listed").select(F.col("key").alias("host"), F.lit(True).alias("_listed"))
        pages, blocked = pages.join(listed, "host", "left"), F.col("_listed")
    else:
        blocked = FilterCascade(hosts).lists(F.col("host"))
    standing = F.when(blocked, "block").otherwise("allow")
    return pages.withColumn("verdict", F.coalesce("verdict", standing)).drop("_listed")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    return judge_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
