"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`pairbook.llm.jobs`
applies them to whole table folders. Nothing else in the library uses this
package.
"""
