"""Corpus jobs. Each reads the Parquet tables in a corpus folder and writes to a new output folder."""

import argparse
import os
import sys
from collections.abc import Sequence

from arrcast.errors import ArrcastError
from arrcast.llm import queries, token_files, warc
from arrcast.llm.capture_index import build_capture_index
from arrcast.llm.tokenizing import Vocabulary
from arrcast.session import get_job_session
from arrcast.sources import files

REPORTS = (
    queries.url_verdicts,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.simhash_duplicates,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.shard_layout,
    queries.corpus_spellings,
    queries.tokenizer_agreement,
    queries.toxicity_scores,
)


def tokenize(spark, args) -> None:
    """Write the documents as Huffman-coded token files."""
    tokenizer_path = args.tokenizer or os.path.join(
        os.environ.get("TOKENIZER_DIR", ""), queries.TOKENIZER_FILE
    )
    docs = queries.read_corpus_table(spark, args.corpus, "documents")
    token_files.write_token_files(
        docs, args.output, Vocabulary.from_file(tokenizer_path, args.end_id)
    )


def archive(spark, args) -> None:
    """Write the pages as WARC archives, and their ordered index as the Parquet table `index` beside them."""
    warc.write_archives(
        queries.read_corpus_table(spark, args.corpus, "pages"), args.output
    )
    index = build_capture_index(warc.read_archives(spark, args.output, payloads=False))
    index.write.parquet(files.join_path(args.output, "index"))


def _write_report(spark, args) -> None:
    args.report(spark, args.corpus).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m arrcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (tokenize, archive, *REPORTS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("corpus", help="folder holding <table>.parquet")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(run=_write_report if job in REPORTS else job, report=job)
        if job is tokenize:
            subparser.add_argument(
                "--tokenizer",
                help=f"JSON file (default: $TOKENIZER_DIR/{queries.TOKENIZER_FILE})",
            )
            subparser.add_argument(
                "--end-id",
                type=int,
                default=queries.EOS_TOKEN_ID,
                help="id that follows each document",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = get_job_session([args.corpus])
    try:
        if files.exists(spark, args.output):
            raise ArrcastError(f"{args.output} exists already; name a new folder.")
        args.run(spark, args)
    except ArrcastError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
