"""Prepare text corpora for training language models.

| Module | Purpose |
|---|---|
| `licenses` | Detect license texts and notices |
| `templates` | Extract the main text of web pages |
| `conversations` | Reconstruct conversations from messages that quote each other |
| `language` | Identify the language of each text |
| `exact_dedup` | Find exact duplicate texts in a stream |
| `simhash` | Find near-duplicate texts |
| `embeddings` | Find near-duplicate vectors |
| `substrings` | Remove repeated passages |
| `mixing` | Mix sources to target weights |
| `packing` | Pack tokens into sequences |

Each module takes DataFrames with integer ids and ignores any extra columns. `jobs` applies them to
the tables in a data folder. Nothing else in the library depends on this package.
"""
