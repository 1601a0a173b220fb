"""Relational operators over change streams: decoding, keyed state, joins, changelogs."""
