"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: scoring (``toxicity``,
``quality_network``, ``quality_rules``, ``language_model``), search
(``licenses``, ``decontamination``, ``secrets``, ``personal_data``), near duplicates
(``near_duplicates``), phrase mining (``phrases``), repair of chats
(``conversations``), tokenizing (``pieces``) and web archives (``web_archive``). ``jobs`` applies them to a folder of tables.
"""
