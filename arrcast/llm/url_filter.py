"""Apply host and path allowlists and blocklists to pages without joining the pages to the rules."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.llm.batches import lengths_to_offsets
from arrcast.llm.bloom_cascade import (
    BloomCascade,
    build_cascade,
    estimate_cascade_bytes,
)
from arrcast.llm.columns import pack_columns, text_or_empty, unpack_columns
from arrcast.sources.scratch import RollingMaterializer, materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
URL_BATCH_SIZE = 1024

# Combined size limit for the two cascades sent to the executors; enough for about ten million rules.
MAX_CASCADE_BYTES = 64 * 2**20


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add each page's URL `host` and `path`, the highest-precedence matching `rule` (if any), and the `verdict`.

    `rules` has columns host, path and verdict (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    going to the longer host and then to block. A null rule path is treated as empty, and rules with no
    host or verdict are ignored.

    A first Bloom cascade, built over the domains of all pages, identifies the domains that have rules
    with no false positives. Candidate rule keys are generated only for those domains, and a second
    cascade over the keys identifies the ones that exist in `rules`. Rule sets too large for one pass are
    hash-partitioned into buckets and applied sequentially. `pages` is read multiple times and must not change.

    A URL that is null or lacks "://" gets an empty host and path and the default verdict. Duplicate rows are
    kept, empty input gives empty output, and existing columns with any of the four new names are replaced.
    """
    rules = materialize(_filter_valid_rules(rules))
    label_counts, path_lengths, all_verdicts_valid, rule_count = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.bool_and(F.col("verdict").isin(*VERDICTS)),
        F.count("*"),
    ).first()
    if default not in VERDICTS or all_verdicts_valid is False:
        raise InvalidInputError(f"A verdict must be one of {', '.join(VERDICTS)}.")

    url = F.make_valid_utf8(text_or_empty("url"))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    annotated = pack_columns(
        pages,
        host=_ascii_lower(host),
        path=path,
        fitting=F.array().cast("array<string>"),
    )
    urls = annotated.select("host", "path")
    depths = F.lit(label_counts).cast("array<int>")
    domains = urls.select("host", F.explode(depths).alias("depth")).selectExpr(
        "substring_index(host, '.', -depth) key"
    )
    domain_count = pages.count() * len(label_counts)
    universe_count = domain_count * len(path_lengths) * len(VERDICTS)

    keyed_rules = rules.select(
        "host", F.concat_ws("/", "verdict", "host", "path").alias("key")
    )
    estimated_bytes = estimate_cascade_bytes(
        rule_count, domain_count
    ) + estimate_cascade_bytes(rule_count, universe_count)
    num_buckets = estimated_bytes // max_cascade_bytes + 1
    materializer = RollingMaterializer()
    for bucket in range(num_buckets):
        bucket_rules = keyed_rules.filter(
            F.pmod(F.xxhash64("key"), num_buckets) == bucket
        )
        host_cascade = build_cascade(
            bucket_rules.selectExpr("host AS key"), domains, domain_count
        )
        shapes = RuleShapes(label_counts, path_lengths, host_cascade)
        rule_cascade = build_cascade(
            bucket_rules, urls.mapInArrow(shapes.universe, "key string"), universe_count
        )
        annotated = materializer.store(annotated) if bucket else annotated
        annotated = annotated.withColumn(
            "fitting", F.concat("fitting", _candidate_rule_keys(shapes, rule_cascade))
        )

    best_match = F.array_max(F.transform("fitting", _precedence))
    result = annotated.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    )
    return unpack_columns(result, "host", "path", "rule", "verdict")


@dataclass(frozen=True)
class RuleShapes:
    """The distinct host label counts and path lengths of the rules, and a cascade of the `hosts` that have rules."""

    label_counts: list[int]
    path_lengths: list[int]
    hosts: BloomCascade

    def keys(self, hosts: pa.Array, paths: pa.Array) -> Iterator[pa.Array]:
        """Yield, in batches, each URL's list of candidate rule keys in the form verdict/host/path."""
        for start in range(0, max(len(hosts), 1), URL_BATCH_SIZE):
            batch_hosts, batch_paths = (
                column[start : start + URL_BATCH_SIZE].to_pylist()
                for column in (hosts, paths)
            )
            domains_by_host = self._listed_domains(set(batch_hosts))
            yield pa.array(
                list(
                    map(
                        self._keys_of,
                        map(domains_by_host.get, batch_hosts),
                        batch_paths,
                    )
                ),
                pa.list_(pa.string()),
            )

    def universe(
        self, url_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate keys of all (host, path) rows, deduplicated within each output batch."""
        for batch in url_batches:
            for key_lists in self.keys(batch["host"], batch["path"]):
                yield pa.record_batch({"key": key_lists.flatten().unique()})

    def _listed_domains(self, hosts: set[str]) -> dict[str, set[str]]:
        domains_by_host = {
            host: {".".join(host.split(".")[-count:]) for count in self.label_counts}
            for host in hosts
        }
        distinct_domains = pa.array(set().union(*domains_by_host.values()), pa.string())
        domains_with_rules = set(
            distinct_domains.filter(self.hosts.contains(distinct_domains)).to_pylist()
        )
        return {
            host: domains & domains_with_rules
            for host, domains in domains_by_host.items()
        }

    def _keys_of(self, domains: set[str], path: str) -> list[str]:
        prefixes = (
            [path[:length] for length in self.path_lengths if length <= len(path)]
            if domains
            else []
        )
        return [
            f"{verdict}/{domain}/{prefix}"
            for verdict in VERDICTS
            for domain in domains
            for prefix in prefixes
        ]


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Drop incomplete rules and normalize the rest.

    Hosts containing a slash are also dropped, since they match no URL and would make the rule key ambiguous.
    """
    valid_rules = rules.filter(
        "host != '' AND NOT contains(host, '/') AND verdict IS NOT NULL"
    )
    return valid_rules.select(
        _ascii_lower("host").alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )


def _candidate_rule_keys(shapes: RuleShapes, cascade: BloomCascade) -> Column:
    def filter_by_cascade(key_lists: pa.Array) -> pa.Array:
        encoded_keys = key_lists.values.dictionary_encode()
        is_match = cascade.contains(encoded_keys.dictionary)[
            encoded_keys.indices.to_numpy()
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_match)[key_lists.offsets],
            key_lists.values.filter(is_match),
        )

    @F.arrow_udf("array<string>")
    def find_matching_keys(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(filter_by_cascade, shapes.keys(hosts, paths)))

    return find_matching_keys("host", "path")


def _precedence(key: Column) -> Column:
    """Parse a rule key into a struct that sorts the highest-precedence rule last."""
    verdict, host, path = (F.split(key, "/", 3)[i] for i in range(3))
    rule = F.concat(host, path)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
