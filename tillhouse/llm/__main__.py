"""Run a corpus query on a data folder and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import get_spark_session

QUERIES = (
    queries.page_articles,
    queries.document_languages,
    queries.exact_duplicate_groups,
    queries.simhash_components,
    queries.repeated_substrings,
    queries.copied_passages,
    queries.pseudonymous_documents,
    queries.source_mix,
    queries.packed_pieces,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        command.add_argument(
            "--data",
            required=True,
            help="the folder with documents.parquet or pages.parquet",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        spark or get_spark_session(options.query.__name__), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
