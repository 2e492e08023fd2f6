"""Prepare a text corpus for training a language model: filter, deduplicate, mix and encode it."""

from boroscope.workspace import pickle_module_by_value

pickle_module_by_value(__name__)
