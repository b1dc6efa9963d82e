"""Subcommands that search movies and then append new submissions."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from footfall import defaults, schemas
from footfall.cli.options import add_command, add_key_value_option
from footfall.operators.search import HIT_FIELDS, get_hits_page
from footfall.plans.search.queries import movie_search_job
from footfall.sinks.search_cluster import ElasticsearchCluster


def add_commands(subparsers) -> None:
    tables = add_command(subparsers, "search", _search_tables)
    tables.add_argument("--data", required=True, metavar="FOLDER")
    tables.add_argument(
        "--output", required=True, metavar="TABLE", help="takes the submissions"
    )
    _add_page_options(tables)

    cluster = add_command(subparsers, "search-cluster", _search_cluster)
    cluster.add_argument("--nodes", required=True)
    cluster.add_argument("--index", required=True, help="holds the movies")
    cluster.add_argument(
        "--score-field", default="score", help="what the index calls the score"
    )
    cluster.add_argument(
        "--append",
        nargs=2,
        metavar=("TABLE", "INDEX"),
        help="submissions, and where to add them",
    )
    add_key_value_option(
        cluster, "--cluster-option", "an option of the search cluster's connector"
    )
    _add_page_options(cluster)


def _add_page_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("page").add_argument
    add("--phrase", default=defaults.SEARCH_PHRASE)
    add("--order", choices=["desc", "asc"], default="desc")
    add("--from", dest="skip", type=int, default=0)
    add("--size", type=int, default=defaults.PAGE_SIZE)
    add("--fields", nargs="+", choices=[*HIT_FIELDS, "highlighted"], default=HIT_FIELDS)


def _page_settings(args: Namespace) -> dict:
    settings = {
        name: getattr(args, name) for name in ("phrase", "skip", "size", "fields")
    }
    return settings | {"ascending": args.order == "asc"}


def _show_hits(hits: DataFrame, args: Namespace) -> None:
    hits.orderBy("hit").show(args.size, truncate=False)


def _search_tables(spark: SparkSession, args: Namespace) -> None:
    """Show a page of the movies that match a phrase, then append the submissions."""
    _show_hits(
        movie_search_job(spark, args.data, args.output, **_page_settings(args)), args
    )


def _search_cluster(spark: SparkSession, args: Namespace) -> None:
    """Search movies in an Elasticsearch index and optionally append submissions."""
    cluster = ElasticsearchCluster(args.nodes, options=dict(args.cluster_option))
    movies = cluster.matching(spark, args.index, args.phrase, args.score_field)
    _show_hits(get_hits_page(movies, **_page_settings(args)), args)
    if args.append:
        table, index = args.append
        cluster.append(
            spark.read.schema(schemas.MOVIE_SUBMISSIONS_SCHEMA).parquet(table), index
        )
