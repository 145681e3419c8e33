WITH known AS (
    SELECT [
        '[PPA].[PPA com Fotografia].[Descrição de PPA com Fotografia].[MEMBER_CAPTION]',
        '[Iniciativa].[Iniciativas].[Iniciativa].[MEMBER_CAPTION]',
        '[Ação].[Ação].[Nome de Ação].[MEMBER_CAPTION]',
        '[Natureza Orçamentária].[Código Estruturado 4 nível].[Código Estruturado 4 nível].[MEMBER_CAPTION]',
        '[Natureza Orçamentária].[Descrição de Natureza 4 nível].[Descrição de Natureza 4 nível].[MEMBER_CAPTION]',
        '[Measures].[ReceitaAjustado]',
        '[Measures].[DespesaAjustado]',
        '[Measures].[Executado_Receita_ano]'
    ] AS wanted, *
    FROM cube_exports
), located AS (
    SELECT *, [i FOR i IN range(1, len(headers) + 1) IF list_contains(wanted, headers[i]) IS NOT TRUE] AS unknown_at
    FROM known
)
SELECT
    row_id, export_id,
    cells[list_position(headers, wanted[1])] AS snapshot_label,
    cells[list_position(headers, wanted[2])] AS project,
    cells[list_position(headers, wanted[3])] AS action_name,
    cells[list_position(headers, wanted[4])] AS nature_code,
    cells[list_position(headers, wanted[5])] AS nature,
    cells[list_position(headers, wanted[6])] AS revenue_budget,
    cells[list_position(headers, wanted[7])] AS expense_budget,
    cells[list_position(headers, wanted[8])] AS revenue_actual,
    [headers[i] FOR i IN unknown_at] AS other_headers,
    [cells[i] FOR i IN unknown_at] AS other_cells
FROM located
