"""Operators that turn crawled pages, documents and chats into training data for language models."""

import sys

from pyspark import cloudpickle

from scoreframe.markup import tags

# Pickle these modules by value so they ship with each task and need not be installed on executors.
for module in (sys.modules[__name__], tags):
    cloudpickle.register_pickle_by_value(module)
