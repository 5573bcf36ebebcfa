"""Command line: ``python -m hourwise files-to-gold WEATHER CRIMES WEATHER_OUT CRIME_OUT GOLD_OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourwise.plans.files import files_to_gold


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourwise", description="Hourly weather and crime layers.")
    job = parser.add_subparsers(dest="job", required=True).add_parser(
        "files-to-gold", help="build both silver layers and gold, as headed CSV, from a JSON and a CSV file"
    )
    job.add_argument("weather", help="weather observations as JSON records")
    job.add_argument("crimes", help="crime reports as headed CSV")
    job.add_argument("weather_out", help="folder for weather silver")
    job.add_argument("crime_out", help="folder for crime silver")
    job.add_argument("gold_out", help="folder for gold")
    job.add_argument("--array", action="store_true", help="the weather file is one JSON array, not a record per line")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("hourwise files-to-gold").getOrCreate()
    gold = files_to_gold(spark, chosen.weather, chosen.crimes, chosen.weather_out, chosen.crime_out, chosen.gold_out,
                         weather_array=chosen.array)
    print(f"{gold.count()} rows of gold in {chosen.gold_out}")


if __name__ == "__main__":
    main()
