-- uses: open_posting_feed
SELECT * EXCLUDE (posting_key), true AS is_safe FROM open_posting_feed
