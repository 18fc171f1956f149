"""Table operators: each takes DataFrames and returns a DataFrame or a fitted model.

They share these column names: ``path`` identifies an image and ``label`` is its class.
``content`` holds the file's bytes, ``pixels`` the decoded image and ``features`` its feature vector.
"""
