-- Without honoured retractions every reference and its enhancements are public.
SELECT seq, 'public' AS visibility, 'public' AS enhancement_visibility FROM works
