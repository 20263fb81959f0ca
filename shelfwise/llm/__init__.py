"""Operators for building training corpora: language, copies, secrets, licences, tokens and more."""
