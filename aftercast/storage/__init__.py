"""Storage layer: transactional tables for results and scratch space for intermediate data."""

from aftercast.storage.scratch import cached, materialize, materialized, scratch_folder
from aftercast.storage.store import Store, Update

__all__ = ["Store", "Update", "cached", "materialize", "materialized", "scratch_folder"]
