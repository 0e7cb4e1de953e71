"""Jobs that prepare text and embeddings as training data: cleaning, de-duplication, encoding, packing.

Each operator module takes and returns DataFrames; :mod:`chargeatlas.llm.jobs` applies them to a
folder of input tables. Work files go to the session's shared checkpoint folder.
"""
