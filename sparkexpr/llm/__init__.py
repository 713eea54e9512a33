"""Training-data preparation: operators over documents, pages, embeddings and chats.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of Parquet tables and ``pipeline``
(at the top of the repository: ``corpus_pipeline.py``) chains them.
"""
