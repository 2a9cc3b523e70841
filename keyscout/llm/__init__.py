"""Operators that turn web pages, documents, chats and embeddings into training data for language models.

| Module | Purpose |
| --- | --- |
| `warc` | write and read web archives |
| `main_text` | extract the main content from a page |
| `language` | identify a text's language |
| `toxicity` | score insults and threats |
| `exact_dedup`, `simhash` | remove exact and near-duplicate documents |
| `mixing` | upsample and downsample documents to match target source weights |
| `chat` | convert conversations into training examples |
| `bpe` | encode text as token ids and decode them |
| `neighbours` | run nearest-neighbour search over embeddings |

Operators read the columns defined in `tables` and ignore all others, regardless of name. Unless documented
otherwise, an operator treats null text as empty, returns one row per input row, including duplicates, and
returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
