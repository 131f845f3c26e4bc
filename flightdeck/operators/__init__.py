"""Table operators: cleaning, measures, filters, joins and ranking."""
