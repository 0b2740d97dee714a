"""Text corpus preprocessing for language model training.

| Module | Purpose |
|---|---|
| `language_id` | Identify the languages in mixed-language texts |
| `line_dedup` | Remove lines repeated across many documents |
| `simhash`, `embedding_dedup` | Cluster near-duplicate texts and embeddings |
| `decontamination` | Detect benchmark questions, including variants with different numbers, names and units |
| `pii`, `secret_scan`, `licenses` | Detect PII, credentials and license notices |
| `bpe` | Encode texts as token IDs and decode them |
| `sharding` | Partition records into shards of nearly equal size |
| `cli`, `resumable` | Run a single operator from the command line, or a resumable pipeline of operators |

Operators that add columns overwrite input columns of the same name and pass all others through.
The rest of the library does not depend on this package.
"""
