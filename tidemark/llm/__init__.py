"""Operators that turn raw documents, pages and chat logs into training data.

Each module holds one operator with its general interface, and a thin
function that applies it to the tables under a folder.
"""
