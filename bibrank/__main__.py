"""Command line: rank a folder of XML bibliography files into sorted text lines.

    python -m bibrank INPUT_FOLDER OUTPUT_FOLDER [--all-tags] [--decode-entities]
    spark-submit --py-files bibrank.zip run_bibrank.py INPUT_FOLDER OUTPUT_FOLDER

where ``run_bibrank.py`` holds ``from bibrank.__main__ import main; main()``.

The session comes from the environment (``spark-submit`` or the defaults);
the output folder must not exist.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bibrank.plans.xml_jobs import rank_xml_folder
from bibrank.sources.rank_text import write_rank_text
from bibrank.sources.xml_scan import PUBLICATION_TAGS, RECORD_TAGS


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, rank the input folder and write the text lines."""
    parser = argparse.ArgumentParser(prog="bibrank", description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of .xml or .xml.gz bibliography files")
    parser.add_argument("output", help="new folder for the '(node,rank)' text lines")
    parser.add_argument("--all-tags", action="store_true",
                        help="read all ten record types, not only articles and conference papers")
    parser.add_argument("--decode-entities", action="store_true",
                        help="decode HTML entities in names and venues before ranking")
    parser.add_argument("--encoding", default="UTF-8", help="charset of the input files")
    parser.add_argument("--rounds", type=int, default=5, help="number of ranking rounds")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("bibrank").getOrCreate()
    tags = RECORD_TAGS if args.all_tags else PUBLICATION_TAGS
    ranks = rank_xml_folder(spark, args.input, tags, args.decode_entities, args.encoding,
                            args.rounds)
    write_rank_text(ranks, args.output)


if __name__ == "__main__":
    main()
