"""Run one corpus query over a folder of exported tables, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import get_spark

QUERIES = (
    queries.host_quality,
    queries.language_id,
    queries.url_filter,
    queries.license_scan,
    queries.secret_scan,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.decontamination,
    queries.bpe_encoding,
    queries.sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "--data-dir",
            required=True,
            help="folder with documents, pages and benchmark as Parquet",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_spark(
        f"tillhouse {args.query.__name__}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
