"""Jobs that prepare text corpora for training language models.

Every operator takes and returns DataFrames; Python runs inside tasks on Arrow batches, except
where a module says that it uses DataFrame functions only.
"""
