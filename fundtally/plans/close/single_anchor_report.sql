-- uses: appropriation_report
-- swaps: anchored_lines = singly_anchored_lines
SELECT * FROM appropriation_report
