-- uses: similar_document_links
SELECT doc_id, n_shingles, component_id FROM similar_document_links
