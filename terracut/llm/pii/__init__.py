"""Replacing personal data by keyed surrogates, with built-in functions only.

``entities`` finds the mentions, ``surrogates`` gives each entity a replacement of its own, and
``replace`` writes those into the texts.
"""

from terracut.llm.pii.replace import replace_personal_data

__all__ = ["replace_personal_data"]
