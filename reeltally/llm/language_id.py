"""Language identification using hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps
to a random vector, and an n-gram is encoded as the product of its letters' rotated vectors. N-gram
vectors are bundled into a text vector, and text vectors into a language profile. No text is
shuffled. Irregular documents are handled as in `corpus`.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, greatest, lit

from reeltally.llm.corpus import documents
from reeltally.llm.kernels import hypervectors
from reeltally.llm.vector_sums import sum_over_tasks

UNDETERMINED = "und"
MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageProfiles:
    """A unit-norm prototype vector for each of the `languages`, which are sorted ascending."""

    encoder: hypervectors.Encoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 2048, width: int = 3, seed: int = 0
    ) -> "LanguageProfiles":
        """Fit profiles on the `text` of all documents with a non-null `lang`, weighted equally."""
        if dimensions % 64 or not 1 <= width <= min(3, dimensions // 64):
            raise ValueError(
                "the dimensions must be a multiple of 64, and the width 1 to 3"
            )
        labeled_docs = (
            documents(docs, "lang")
            .filter(col("lang").isNotNull())
            .select("text", "lang")
        )
        lang_rows = (
            labeled_docs.select("lang")
            .distinct()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        encoder = hypervectors.Encoder(dimensions, width, seed)
        languages = [lang for (lang,) in lang_rows]
        sum_profiles = partial(
            hypervectors.sum_language_profiles, encoder=encoder, languages=languages
        )
        sums = sum_over_tasks(labeled_docs, sum_profiles, len(languages) * dimensions)
        return cls(
            encoder,
            languages,
            hypervectors.normalize_rows(sums.reshape(-1, dimensions)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each document's nearest language (`lang_pred`) and cosine similarity (`score`).

        Scores range from 0 to 1, and ties go to the first language. If a document has no letters
        or the model has no languages, the prediction is "und" with a score of 0.
        """
        docs = documents(docs)
        language, score = lit(UNDETERMINED), lit(0.0)
        if self.languages:
            find_nearest = partial(
                hypervectors.find_nearest_prototypes,
                encoder=self.encoder,
                prototypes=self.prototypes,
            )
            docs = docs.mapInArrow(
                find_nearest, "doc_id long, nearest int, cosine double"
            )
            language = coalesce(get(lit(self.languages), "nearest"), language)
            score = greatest("cosine", score)
        return docs.select("doc_id", language.alias("lang_pred"), score.alias("score"))
