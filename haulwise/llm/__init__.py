"""Preparation of training text: filtering, deduplication, mixing and rendering.

Every operator takes a DataFrame of documents (or pages, or chat turns) and
returns a DataFrame, so operators chain freely.  ``queries`` applies each one
to the standard tables of a folder.

* ``source_mixing``     - fixed-size samples of each source at target weights
* ``language_labels``   - word-level language labels by a conditional random field
* ``adaptive_quality``  - quality rules whose thresholds follow each source
* ``toxicity``          - toxicity scores learned by weak supervision
* ``decontamination``   - documents that hold benchmark items
* ``url_rules``         - pattern rules for URLs behind a token index
* ``repeated_passages`` - removal of long byte strings that occur earlier
* ``fuzzy_lines``       - one line of each group of nearly equal lines
* ``similarity_join``   - documents linked by shared word sequences
* ``exact_copies``      - one document of each group with equal texts
* ``importance_sampling`` - documents that resemble a target text collection
* ``centroid_clusters`` - clusters of embeddings around centroids
* ``chat_snapshots``    - maximal conversations, rendered for training
"""
