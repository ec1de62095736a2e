-- Staging rows with zero interest.
SELECT * FROM interest_staging WHERE search_term_interest = 0
