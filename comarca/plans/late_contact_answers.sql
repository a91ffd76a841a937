-- Distinct lines loaded more than 48 hours after the answer.
SELECT DISTINCT source_file, line_no, answered_at, loaded_at,
  (epoch_us(loaded_at) - epoch_us(answered_at)) / 3600000000.0 AS delay_hours
FROM contact_answers
WHERE epoch_us(loaded_at) - epoch_us(answered_at) > 48 * 3600000000
