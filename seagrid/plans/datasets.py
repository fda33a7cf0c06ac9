"""Descriptions of the three observation datasets.

A dataset is described once by a frozen `DatasetSpec`; ingest, audit and
publishing code take the spec, so a fourth dataset needs no new logic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from seagrid.sources.tables import MET_OBS_SCHEMA, MP_SAMPLES_SCHEMA, OSU_READINGS_SCHEMA


@dataclass(frozen=True)
class DatasetSpec:
    """One observation dataset.

    name      short label used in audit rows ('met', 'mp', 'osu')
    source    input name: a folder (`folder=True`) or file stem under the input root,
              and the Parquet table of the same name
    lat, lon  coordinate columns
    table     published table name
    schema    declared input schema; without one, column types are inferred from the input
    folder    whether the CSV input is a folder of files or a single file
    """

    name: str
    source: str
    lat: str
    lon: str
    table: str
    schema: T.StructType | None = None
    folder: bool = False

    def input_path(self, root: str, fmt: str = "csv") -> str:
        root = root.rstrip("/")
        if fmt == "parquet":
            return f"{root}/{self.source}.parquet"
        return f"{root}/{self.source}" if self.folder else f"{root}/{self.source}.csv"


MET = DatasetSpec("met", "met_obs", "LAT", "LONG", "met_data", MET_OBS_SCHEMA, folder=True)
MP = DatasetSpec("mp", "mp_samples", "Latitude", "Longitude", "mp_data", MP_SAMPLES_SCHEMA)
OSU = DatasetSpec("osu", "osu_readings", "Latitude", "Longitude", "osu_data", OSU_READINGS_SCHEMA)

ALL_DATASETS = (MET, MP, OSU)
