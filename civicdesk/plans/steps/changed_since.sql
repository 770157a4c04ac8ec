SELECT * FROM source_requests SEMI JOIN next_load USING (seq)
