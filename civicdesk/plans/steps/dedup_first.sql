SELECT * FROM source_requests SEMI JOIN first_copies USING (seq)
