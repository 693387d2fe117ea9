"""Training-corpus preparation on Spark.

Each module holds one operator over documents, conversations or vectors as a
``DataFrame`` or ``Column`` function; :mod:`basketflow.llm.reports` applies them to whole tables.
Text work runs in Arrow-batched functions, so only the text itself travels to Python, and
everything that needs a shuffle (links, groups, file ranges) is moved by Spark.
"""
