"""Mappings from reported account names to canonical names.

Matching is on the whole label and is exact. Several accounts can share a canonical name, so
amounts must be summed by account code and never by label.
"""

# Balance sheet: reported name -> canonical name.
BALANCE_SHEET_LABELS = {
    "Ativo Total": "ATIVO TOTAL",
    "Ativo Circulante": "ATIVO CIRCULANTE",
    "Ativo Não Circulante": "ATIVO NÃO CIRCULANTE",
    "Realizável a Longo Prazo": "REALIZÁVEL A LONGO PRAZO",
    "Investimentos": "INVESTIMENTOS",
    "Imobilizado": "IMOBILIZADO",
    "Intangível": "INTANGÍVEL",
    "Passivo Total": "PASSIVO TOTAL",
    "Passivo Circulante": "PASSIVO CIRCULANTE",
    "Passivo Não Circulante": "PASSIVO NÃO CIRCULANTE",
    "Patrimônio Líquido Consolidado": "PATRIMÔNIO LÍQUIDO",
    "Patrimônio Líquido": "PATRIMÔNIO LÍQUIDO",
    "Capital Social Realizado": "CAPITAL SOCIAL REALIZADO",
    "Reservas de Capital": "RESERVAS DE CAPITAL",
    "Reservas de Lucros": "RESERVAS DE LUCROS",
    "Lucros/Prejuízos Acumulados": "LUCROS/PREJUÍZOS ACUMULADOS",
    "Outros Resultados Abrangentes": "OUTROS RESULTADOS ABRANGENTES",
}

# Income statement: reported name -> canonical name.
INCOME_LABELS = {
    "Receita de Venda de Bens e/ou Serviços": "RECEITA LÍQUIDA",
    "Receita Bruta": "RECEITA LÍQUIDA",
    "Receita Líquida": "RECEITA LÍQUIDA",
    "Custo dos Bens e/ou Serviços Vendidos": "CUSTO DAS VENDAS",
    "Custo das Mercadorias Vendidas": "CUSTO DAS VENDAS",
    "Resultado Bruto": "LUCRO BRUTO",
    "Lucro Bruto": "LUCRO BRUTO",
    "Despesas com Vendas": "DESPESAS DE VENDAS",
    "Despesas Gerais e Administrativas": "DESPESAS G&A",
    "Outras Receitas e Despesas Operacionais": "OUTRAS RECEITAS/DESPESAS OPERACIONAIS",
    "Resultado Antes do Resultado Financeiro e dos Tributos": "EBIT",
    "Resultado Financeiro": "RESULTADO FINANCEIRO",
    "Receitas Financeiras": "RECEITAS FINANCEIRAS",
    "Despesas Financeiras": "DESPESAS FINANCEIRAS",
    "Resultado Antes dos Tributos sobre o Lucro": "RESULTADO ANTES IR/CS",
    "Imposto de Renda e Contribuição Social sobre o Lucro": "IR E CSLL",
    "Resultado Líquido das Operações Continuadas": "LUCRO OPERAÇÕES CONTINUADAS",
    "Resultado Líquido de Operações Descontinuadas": "RESULTADO OPERAÇÕES DESCONTINUADAS",
    "Lucro/Prejuízo Consolidado do Período": "LUCRO LÍQUIDO",
    "Lucro/Prejuízo do Período": "LUCRO LÍQUIDO",
    "Atribuído a Sócios da Empresa Controladora": "LUCRO LÍQUIDO CONTROLADORA",
    "Atribuído a Sócios Não Controladores": "LUCRO LÍQUIDO NÃO CONTROLADORES",
}

# Cash-flow statement: reported name -> canonical name.
CASH_FLOW_LABELS = {
    "Caixa Líquido Atividades Operacionais": "FCO - FLUXO DE CAIXA OPERACIONAL",
    "Caixa Gerado nas Operações": "FCO - FLUXO DE CAIXA OPERACIONAL",
    "Caixa Líquido Atividades de Investimento": "FCI - FLUXO DE CAIXA DE INVESTIMENTO",
    "Caixa Líquido Atividades de Financiamento": "FCF - FLUXO DE CAIXA DE FINANCIAMENTO",
    "Variação Cambial sobre Caixa e Equivalentes": "VARIAÇÃO CAMBIAL SOBRE CAIXA",
    "Aumento (Redução) de Caixa e Equivalentes": "VARIAÇÃO LÍQUIDA DE CAIXA",
    "Variação Líquida de Caixa e Equivalentes": "VARIAÇÃO LÍQUIDA DE CAIXA",
    "Caixa e Equivalentes Caixa Início do Período": "SALDO INICIAL DE CAIXA",
    "Caixa e Equivalentes Caixa Final do Período": "SALDO FINAL DE CAIXA",
}
