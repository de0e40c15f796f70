SELECT * FROM billing_lines
