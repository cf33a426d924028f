"""Column expressions for airport codes, station IDs and comma-separated name lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundstop.config import CodeRule

WBAN_WIDTH = 5


def pad_wban(wban: Column) -> Column:
    """Left-pad the WBAN part of a station ID with zeros, without truncating longer values."""
    return F.when(F.length(wban) < WBAN_WIDTH, F.lpad(wban, WBAN_WIDTH, "0")).otherwise(
        wban
    )


def station_id(usaf: Column, wban: Column) -> Column:
    """Build the weather source's station ID from USAF and WBAN codes; null if either is null."""
    return F.concat(usaf, pad_wban(wban))


def extract_icao_from_file_name(file_name: Column | str) -> Column:
    """Extract the ICAO code prefix from a weather file name."""
    return F.substring_index(file_name, "_", 1)


def icao_to_iata(icao: Column | str, rule: CodeRule) -> Column:
    """Convert an ICAO code to the flight data's IATA code. The rules differ for KKxx and Pxxx."""
    if rule == "strip_k":
        return F.regexp_replace(icao, "^K+", "")
    if rule == "drop_first":
        return F.substr(icao, F.lit(2))
    raise ValueError(f"Unknown airport code rule {rule!r}.")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
