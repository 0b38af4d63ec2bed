"""Access to a site's data directory, which contains its input tables and settings."""

import tomllib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import Dictionaries, parse_lemmas, parse_lexicon
from threadpulse.sources.tables import read_table, stream_table, table_path
from threadpulse.storage import exists, read_small_file

SETTINGS_FILE = "settings.toml"


@dataclass(frozen=True)
class DataFolder:
    """Lazy access to the inputs under ``path``. Only the inputs that are accessed must exist."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return exists(self.spark, table_path(self.path, name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path, name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables and return them in the order given."""
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        return stream_table(self.spark, self.path, name)

    @cached_property
    def settings(self) -> Settings:
        """The default settings, overridden by those in the folder's ``settings.toml``, if any."""
        settings_path = f"{self.path}/{SETTINGS_FILE}"
        if not exists(self.spark, settings_path):
            return DEFAULT_SETTINGS
        return Settings(**tomllib.loads(read_small_file(self.spark, settings_path)))

    @cached_property
    def lemmas(self) -> DataFrame:
        """Lookup table from word ``form`` to ``lemma``."""
        return parse_lemmas(self.table("lemma_lines"))

    @cached_property
    def lexicon(self) -> DataFrame:
        """Lookup table from ``word`` to sentiment ``label``."""
        return parse_lexicon(self.table("sentiment_lines"))

    @cached_property
    def dictionaries(self) -> Dictionaries:
        """The stop word, lemma and sentiment lookup tables."""
        return Dictionaries(self.table("stop_words"), self.lemmas, self.lexicon)
